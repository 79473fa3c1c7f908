"""Messages that catch up late, JSON that isn't, and fields with awkward characters. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.json_decode import compact_json_without_nulls, with_exposure_fields
from tidewater.functions.time import event_time
from tidewater.functions.tokenize import space_tokens
from tidewater.plans.tallies import parse_tally_lines
from tidewater.sinks.files import read_delimited, write_delimited


def test_only_one_json_object_decodes(spark):
    texts = ["{'userid':'a'}", '{"userid":"a"} more', '{"userid":"a"}{"userid":"b"}', '{"userid":NaN}', '[1]', '{"userid":"a"}']
    df = with_exposure_fields(spark.createDataFrame([(t,) for t in texts], "value string"))
    assert [r.error for r in df.select("_d.error").collect()] == ["unparseable"] * 5 + [None]


def test_compact_json_keeps_numbers_and_survives_odd_text(spark):
    long_number = "1" * 5000
    texts = {'{"a": 1e400, "b": null}': '{"a":1e400}', '{"a": 0.10000000000000000000001}': '{"a":0.10000000000000000000001}',
             f'{{"a": {long_number}}}': f'{{"a":{long_number}}}', '{"a": "\\ud83d"}': '{"a":"\\ud83d"}', '{"a": NaN}': None,
             "[" * 100000: None, '{"é": "ü"}': '{"é":"ü"}'}
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r[0] for r in df.select(compact_json_without_nulls("value")).collect()] == list(texts.values())


def test_delimited_fields_come_back_whole(spark, scratch):
    rows = [('say "hi"', 1), ("two\nlines", 2), ("back\\slash", 3), (None, 4), ("", 5), ("a,b", 6), (" x ", 7)]
    write_delimited(spark.createDataFrame(rows, "t string, n int"), f"{scratch}/csv")
    assert sorted(map(tuple, read_delimited(spark, f"{scratch}/csv", "t string, n int").collect()), key=lambda r: r[1]) == rows


def test_line_separators_inside_words(spark):
    assert spark.createDataFrame([("hello \r",)], "v string").select(space_tokens("v")).first()[0] == ["hello", "\r"]
    words = parse_tally_lines(spark.createDataFrame([("a\r b,3",)], "value string")).rows.first()
    assert tuple(words) == ("a\r b", 3)


def test_times_beyond_a_timestamp_are_null(spark):
    assert spark.range(1).select(event_time(F.lit(1700000000000000000), "ms").isNull()).first()[0]
