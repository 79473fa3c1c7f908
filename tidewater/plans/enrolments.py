"""Students and their course enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.relational import left_join
from tidewater.schemas import ENROLMENTS, STUDENTS
from tidewater.session import fresh_dir
from tidewater.sinks.files import write_delimited
from tidewater.sources.tables import read_table


def students_with_courses(students: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Left outer join of students to enrolments on ``s_no``: ``s_no, s_name, c_no``.

    A student with many enrolments is split across tasks (see ``left_join``).
    """
    return left_join(students, enrolments, ["s_no"]).select("s_no", "s_name", "c_no")


def student_course_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student with each of their courses (NULL when none), also written as CSV.

    The join runs once, into Parquet; the CSV files and the result come from there.
    """
    run = fresh_dir(spark, "student-courses")
    joined = students_with_courses(read_table(spark, data_dir, "students", STUDENTS),
                                   read_table(spark, data_dir, "enrolments", ENROLMENTS))
    joined.write.parquet(f"{run}/rows")
    rows = spark.read.schema(joined.schema).parquet(f"{run}/rows")
    write_delimited(rows, f"{run}/csv", ",")
    return rows


STUDENT_COURSE_LEFT_JOIN_SQL = """
SELECT s.s_no, s.s_name, e.c_no FROM students s LEFT JOIN enrolments e ON s.s_no = e.s_no
"""
