import json

from pyspark.sql import functions as F

from tidewater.functions.json_decode import compact_json_without_nulls, with_exposure_fields, with_news_event
from tidewater.functions.text import join_fields, timed_line
from tidewater.operators.relational import split_on_error

FIELDS = ["userid", "domain_name", "layer_name", "experiment_name"]

# Exposure payloads made up for the test, including deliberately malformed ones.
EXPOSURES = [
    (1, '{"userid":"u1","domain_name":"feed","layer_name":"rank","experiment_name":"A"}'),
    (2, '{"userid":2,"domain_name":"feed","layer_name":"rank","experiment_name":"A","extra":1}'),
    (3, '{"userid":"u1","domain_name":"feed","experiment_name":"A"}'),
    (4, '{"experiment_name":" exp_\\u00e9 ","layer_name":null, "userid" : "u9", "domain_name":"x",'
        ' "nested":{"a":[1,null]}}'),
    (5, '{"userid":"u1","domain_name":"fe'),
    (6, '[1,2]'),
    (7, ''),
    (8, None),
    (9, '"just a string"'),
    (10, '{}'),
]


def _decode(spark, strict):
    df = spark.createDataFrame(EXPOSURES, "offset long, value string")
    rows, quarantine = split_on_error(with_exposure_fields(df, strict=strict), "_d", ["offset"], FIELDS,
                                      ["offset", "value"])
    return ({r.offset: r for r in rows.collect()}, {r.offset: r.reason for r in quarantine.collect()})


def test_lenient_exposures(spark):
    rows, bad = _decode(spark, strict=False)
    assert rows[1].asDict() == {"offset": 1, "userid": "u1", "domain_name": "feed", "layer_name": "rank",
                                "experiment_name": "A"}
    assert rows[2].userid == "2"
    assert rows[3].layer_name is None
    assert rows[4].experiment_name == " exp_é " and rows[4].layer_name is None
    assert rows[10].userid is None
    assert set(bad) == {5, 6, 7, 8, 9} and set(bad.values()) == {"unparseable"}


def test_strict_exposures_name_first_missing_field(spark):
    rows, bad = _decode(spark, strict=True)
    assert set(rows) == {1, 2}
    assert bad[3] == "missing layer_name"
    assert bad[4] == "missing layer_name"
    assert bad[10] == "missing userid"
    assert bad[5] == "unparseable"
    assert len(rows) + len(bad) == len(EXPOSURES)


def test_compact_json_drops_null_members_at_every_depth(spark):
    # JSON texts made up for the test, malformed ones included.
    texts = ['{ "b": null, "a": {"x": null, "y": [1, null, {"z": null}]}, "s": "caf\\u00e9" }', "[1]", "{bad", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.j for r in df.select("i", compact_json_without_nulls("v").alias("j")).collect()}
    assert json.loads(got[0]) == {"a": {"y": [1, None, {}]}, "s": "café"}
    assert " " not in got[0]
    assert got[1] is None and got[2] is None and got[3] is None


# Clickstream payloads made up for the test.
NEWS = [
    (1, '{"content":{"time":1700000000000,"event":"AppClick","properties":{"userId":9}}}'),
    (2, '{"content":"{\\"time\\":1700000001000,\\"event\\":\\"AppClick\\",\\"properties\\":{\\"userId\\":\\"10\\"}}"}'),
    (3, '{"content":{"event":"AppClick","properties":{"userId":"11"}}}'),
    (4, '{"content":{"time":1700000002000,"event":"AppClick","properties":{"userId":"null"}}}'),
    (5, '{"content":{"time":1700000003000,"event":"AppView","properties":{}}}'),
    (6, '{bad'),
    (7, '{}'),
    (8, '{"content":{"time":1,"properties":{}}}'),
    (9, '{"content":{"time":5,"event":"AppEnd"}}'),
    (10, None),
    (11, '{"content":{"time":null,"event":"AppClick ","properties":"{\\"userId\\":null}"},"source":"app"}'),
    (12, '{"content":"not json"}'),
    (13, '{"content":{"time":"soon","event":"Share","properties":{}}}'),
]


def test_news_events(spark):
    df = spark.createDataFrame(NEWS, "offset long, value string")
    rows, bad = split_on_error(with_news_event(df), "_d", ["offset"], ["userid", "event", "epoch_ms"],
                               ["offset", "value"])
    got = {r.offset: (r.userid, r.event, r.epoch_ms) for r in rows.collect()}
    assert got == {
        1: ("9", "AppClick", 1700000000000),
        2: ("10", "AppClick", 1700000001000),
        3: ("11", "AppClick", 1),
        4: ("null", "AppClick", 1700000002000),
        5: (None, "AppView", 1700000003000),
        11: (None, "AppClick ", 1),
    }
    reasons = {r.offset: r.reason for r in bad.collect()}
    assert reasons == {6: "unparseable", 7: "no content", 8: "no event", 9: "no properties", 10: "null value",
                       12: "content is not an object", 13: "time is not an integer"}


def test_news_events_with_more_than_one_nested_value(spark):
    # Messages made up for the test: text after the object inside a JSON string, and a time with a line break.
    good = '{"event":"E","time":5,"properties":{}}'
    props = '{"event":"E","properties":"{}{}"}'
    values = [json.dumps({"content": c}) for c in (good, good + " trailing", good + good, props, good.replace("5", '"5\\n"'))]
    df = spark.createDataFrame(list(enumerate(values)), "offset long, value string")
    rows, bad = split_on_error(with_news_event(df), "_d", ["offset"], ["epoch_ms"], ["offset"])
    assert [tuple(r) for r in rows.collect()] == [(0, 5)]
    assert {r.offset: r.reason for r in bad.collect()} == {
        1: "content is not an object", 2: "content is not an object", 3: "properties is not an object", 4: "time is not an integer"}


def test_timed_lines(spark):
    # Socket lines made up for the test, with the malformed shapes the feed produces.
    lines = [(1, "1000 kalo"), (2, "2000  two"), (3, "3000"), (4, ""), (5, "t1763 word"),
             (6, "4000 w extra"), (7, "-5 neg"), (8, "99999999999999999999 big"), (9, "+5 plus"), (10, "6000 ")]
    df = spark.createDataFrame(lines, "line_id long, value string")
    got = {r.line_id: (r.p.event_ms, r.p.word, r.p.error) for r in df.select("line_id", timed_line("value").alias("p")).collect()}
    assert got[1] == (1000, "kalo", None)
    assert got[2] == (2000, "", None)
    assert got[3][2] == "no word" and got[4][2] == "no word"
    assert got[5][2] == "time is not an integer"
    assert got[6] == (4000, "w", None)
    assert got[7] == (-5, "neg", None)
    assert got[8][2] == "time is not an integer" and got[9][2] == "time is not an integer"
    assert got[10] == (6000, "", None)


def test_join_fields_keeps_null_positions(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    assert df.select(join_fields("x", "y", "z").alias("l")).first().l == "a,null,3"
    assert df.select(F.concat_ws(",", "x", "y").alias("l")).first().l == "a"
