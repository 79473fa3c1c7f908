from collections import Counter

from tidewater.operators.relational import integer_avg
from tidewater.plans.enrolments import students_with_courses


def test_integer_average_truncates_toward_zero(spark):
    # Tide readings made up for the test: exact and uneven means on both sides of zero, a sum
    # beyond 32 bits, a null beside a value, only nulls, and names that differ by a capital.
    readings = {"ebb": [-7, -2], "slack": [-1, 0], "flood": [5, 6, 6], "Flood": [9], "spring": [2_147_483_647] * 3,
                "neap": [None, 4], "storm": [None, None]}
    rows = spark.createDataFrame([(k, v) for k, values in readings.items() for v in values], "word string, count int")
    got = {r.word: r["count"] for r in integer_avg(rows, ["word"], "count").collect()}
    assert got == {"ebb": -4, "slack": 0, "flood": 5, "Flood": 9, "spring": 2_147_483_647, "neap": 4, "storm": None}


def test_left_join_keeps_unmatched_and_repeated_rows(spark):
    # A roster and enrolments made up for the test: two courses, none, a repeated enrolment, a
    # trailing space that must not match, a missing name, and enrolments of nobody.
    students = spark.createDataFrame([("k-12", "Oona"), ("k-13", "Bram"), ("k-14", None), ("k-15", "Zuri"), ("k-15 ", "Zuri")],
                                     "s_no string, s_name string")
    enrolments = spark.createDataFrame([("knots", "k-12"), ("charts", "k-12"), ("charts", "k-14"), ("charts", "k-14"),
                                        ("radio", "k-15"), ("radio", None), ("radio", "k-99")], "c_no string, s_no string")
    got = Counter(tuple(r) for r in students_with_courses(students, enrolments).collect())
    assert got == Counter({("k-12", "Oona", "knots"): 1, ("k-12", "Oona", "charts"): 1, ("k-13", "Bram", None): 1,
                           ("k-14", None, "charts"): 2, ("k-15", "Zuri", "radio"): 1, ("k-15 ", "Zuri", None): 1})


def test_skew_safe_join_equals_left_join(spark, odd_dir):
    students = spark.read.parquet(f"{odd_dir}/students.parquet")
    enrolments = spark.read.parquet(f"{odd_dir}/enrolments.parquet")
    plain = students.join(enrolments, "s_no", "left").select("s_no", "s_name", "c_no")
    assert Counter(map(tuple, plain.collect())) == Counter(map(tuple, students_with_courses(students, enrolments).collect()))
