from collections import Counter

from pyspark.sql import functions as F

from tidewater.sinks.files import read_delimited, tuple_line, write_bucketed_parquet, write_delimited, write_lines
from tidewater.sinks.topics import PRODUCER_SETTINGS, topic_writer_options
from tidewater.sources.files import read_typed_csv
from tidewater.sources.topics import topic_reader_options
from tidewater.schemas import USER_BEHAVIOR


def test_csv_round_trip_keeps_spaces_quotes_and_nulls(spark, scratch):
    # Student rows made up for the test.
    rows = [("s1", " lead", "c1"), ("s2", "trail ", None), ("s3", 'say "hi", then', "c,2"), ("s4", "", "c3"),
            ("s5", None, "c4"), ("s6", "Ünïcode", "c5")]
    df = spark.createDataFrame(rows, "s_no string, s_name string, c_no string")
    write_delimited(df, f"{scratch}/csv")
    back = read_delimited(spark, f"{scratch}/csv", "s_no string, s_name string, c_no string")
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_typed_csv_reads_positional_fields_and_fails_on_bad_lines(spark, scratch):
    import pathlib
    folder = pathlib.Path(scratch, "behavior")
    folder.mkdir()
    (folder / "a.csv").write_text("1,2,3,pv,10\n4,5,,,11\n6,7,8, pv ,12\n")
    got = read_typed_csv(spark, str(folder), USER_BEHAVIOR).collect()
    assert [tuple(r) for r in got] == [(1, 2, 3, "pv", 10), (4, 5, None, None, 11), (6, 7, 8, " pv ", 12)]
    for bad in ["1,2,3,pv\n", "1,2,3,pv,10,extra\n", "1,2,3000000000,pv,10\n", "1,2,3,pv,1.5\n"]:
        (folder / "b.csv").write_text(bad)
        try:
            read_typed_csv(spark, str(folder), USER_BEHAVIOR).collect()
        except Exception as e:
            assert "b.csv" in str(e)
        else:
            raise AssertionError(f"malformed line accepted: {bad!r}")


def test_lines_and_tuple_rendering(spark, scratch):
    df = spark.createDataFrame([("kalo", 17), ("x", None)], "word string, n long")
    write_lines(df, tuple_line("word", "n"), f"{scratch}/lines")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/lines").collect()) == ["(kalo,17)", "(x,null)"]


def test_bucketed_parquet_folders(spark, scratch):
    df = spark.createDataFrame([("a",), ("b",)], "line string").withColumn(
        "ts", F.to_timestamp(F.lit("2025-11-24 05:59:59")))
    write_bucketed_parquet(df, f"{scratch}/b", "ts")
    import os
    assert os.listdir(f"{scratch}/b").count("bucket=2025-11-24--05") == 1


def test_topic_options():
    assert PRODUCER_SETTINGS == {"kafka.acks": "1", "kafka.batch.size": "163840", "kafka.linger.ms": "10",
                                 "kafka.buffer.memory": "33554432", "kafka.max.request.size": "14805500"}
    opts = topic_writer_options("broker:9092", "out", PRODUCER_SETTINGS)
    assert opts["topic"] == "out" and opts["kafka.bootstrap.servers"] == "broker:9092"
    r = topic_reader_options("broker:9092", "in", "earliest")
    assert r["startingOffsets"] == "earliest" and r["subscribe"] == "in"
