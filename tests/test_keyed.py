from pyspark.sql import functions as F

from tidewater.operators.keyed import keyed_insert, latest_by_key, partial_upsert
from tidewater.schemas import USER_INFO

# Members of a sailing club and changes to them, made up for the test: one complete, one
# without a name, one without an age, and a key whose leading zeros matter.
USERS = [("0410", "Maren Holt", 57), ("410", "Idris", 33), ("77", None, 8), ("9000000001", "Quy", None)]
CHANGES = [(10, "0410", None, 58), (11, "5", "Teodora", None), (12, "5", None, 41), (13, "77", "Pim", None)]


def _frames(spark):
    target = spark.createDataFrame(USERS, USER_INFO)
    changes = spark.createDataFrame(CHANGES, "seq long, userid string, name string, age int")
    return target, changes


def test_keyed_insert_first_write_wins(spark):
    target, changes = _frames(spark)
    got = {r.userid: (r.name, r.age) for r in keyed_insert(target, changes, ["userid"], "seq").collect()}
    assert got == {"0410": ("Maren Holt", 57), "410": ("Idris", 33), "77": (None, 8), "9000000001": ("Quy", None),
                   "5": ("Teodora", None)}


def test_partial_upsert_keeps_unsupplied_fields(spark):
    target, changes = _frames(spark)
    got = {r.userid: (r.name, r.age) for r in partial_upsert(target, changes, ["userid"], "seq").collect()}
    assert got == {"0410": ("Maren Holt", 58), "410": ("Idris", 33), "77": ("Pim", 8), "9000000001": ("Quy", None),
                   "5": ("Teodora", 41)}


def test_upsert_in_pieces_equals_at_once_and_replays_change_nothing(spark):
    target, changes = _frames(spark)
    once = partial_upsert(target, changes, ["userid"], "seq")
    step = partial_upsert(target, changes.where("seq <= 11"), ["userid"], "seq")
    step = partial_upsert(step, changes.where("seq > 11"), ["userid"], "seq")
    replay = partial_upsert(once, changes.where("seq = 12"), ["userid"], "seq")
    assert sorted(once.collect()) == sorted(step.collect()) == sorted(replay.collect())
    again = keyed_insert(keyed_insert(target, changes, ["userid"], "seq"), changes, ["userid"], "seq")
    assert sorted(again.collect()) == sorted(keyed_insert(target, changes, ["userid"], "seq").collect())


def test_latest_by_key(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 3, 7), ("b", 2, 1)], "k string, o long, v long")
    got = {r.k: (r.o, r.v) for r in latest_by_key(df, ["k"], "o", ["v"]).collect()}
    assert got == {"a": (3, 7), "b": (2, 1)}
    assert latest_by_key(df, ["k"], "o", ["v"]).where(F.col("k") == "a").count() == 1
