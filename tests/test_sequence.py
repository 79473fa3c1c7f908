import random

from pyspark.sql import functions as F

from tidewater.operators.sequence import count_window_sum, prefix_aggregates, retract_changelog, running_count
from tidewater.plans.clickstream import stats_changelog
from tidewater.plans.timed_words import mark_late


def _rows(n=300, seed=3):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    return [(i * 3 + rng.randint(0, 2), rng.choice(keys), rng.randint(-50, 50)) for i in range(n)]


def test_prefix_aggregates_across_chunks_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    out = prefix_aggregates(df, ["k"], ["seq"], F.floor(F.col("seq") / 37),
                            {"n": ("count", F.lit(1)), "s": ("sum", "v"), "mx": ("max", "v")}).collect()
    got = {r.seq: (r.n, r.s, r.mx) for r in out}
    for seq, k, v in rows:
        before = [w for s2, k2, w in rows if k2 == k and s2 < seq]
        want = (len(before), sum(before) if before else None, max(before) if before else None)
        assert got[seq] == want, seq


def test_inclusive_prefix_without_keys(spark):
    rows = _rows(120)
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    out = prefix_aggregates(df, [], ["seq"], F.floor(F.col("seq") / 11), {"mx": ("max", "v")}, inclusive=True)
    got = {r.seq: r.mx for r in out.collect()}
    for seq, _, _ in rows:
        assert got[seq] == max(v for s2, _, v in rows if s2 <= seq)


def test_running_count_numbers_each_key(spark):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "seq long, k string, v long").where("k IS NOT NULL")
    got = running_count(df, ["k"], ["seq"], F.floor(F.col("seq") / 17)).collect()
    per_key = {}
    for r in sorted(got, key=lambda r: r.seq):
        per_key[r.k] = per_key.get(r.k, 0) + 1
        assert r.running_count == per_key[r.k]


def test_count_window_sum(spark):
    values = spark.createDataFrame([(i, "w", i) for i in range(1, 8)], "seq long, k string, v long")
    got = [r.window_sum for r in count_window_sum(values, "k", "v", ["seq"], F.floor(F.col("seq") / 3))
           .orderBy("occurrence").collect()]
    assert got == [3, 10, 20]
    ones = spark.createDataFrame([(i, "w", 1) for i in range(8)], "seq long, k string, v long")
    got = [r.window_sum for r in count_window_sum(ones, "k", "v", ["seq"], F.floor(F.col("seq") / 3))
           .orderBy("occurrence").collect()]
    assert got == [2, 4, 5, 5]


def test_retract_changelog_fixture(spark):
    events = spark.createDataFrame(
        [(1, "9", "AppClick", 5), (2, "10", "AppClick", 5), (3, "11", "AppClick", 5),
         (4, "null", "AppClick", 5), (5, None, "AppView", 5)],
        "offset long, userid string, event string, epoch_ms long")
    got = sorted((r.seq, r.is_add, r.max_userid, r.event_count) for r in stats_changelog(events, 2).collect())
    assert got == [(1, True, "9", 1), (2, False, "9", 1), (2, True, "9", 2), (3, False, "9", 2),
                   (3, True, "9", 3)]


def test_retract_changelog_folds_to_final_state(spark):
    rows = [(s, k, str(v)) for s, k, v in _rows(150) if k is not None]
    df = spark.createDataFrame(rows, "seq long, k string, v string")
    log = retract_changelog(df, ["k"], "seq", F.floor(F.col("seq") / 13), "v", "mx", "n").collect()
    for k in {"hot", "a", "b"}:
        adds = sorted((r.seq, r.mx, r.n) for r in log if r.k == k and r.is_add)
        vals = [v for _, k2, v in rows if k2 == k]
        assert adds[-1][1:] == (max(vals), len(vals))
        assert sum(1 for r in log if r.k == k) == 2 * len(vals) - 1


def test_late_lines_against_sequential_watermark(spark):
    rng = random.Random(11)
    rows, t = [], 100_000
    for i in range(400):
        t += rng.randint(0, 3000)
        late = rng.random() < 0.1
        rows.append((i, t - (rng.randint(0, 60_000) if late else rng.randint(0, 1500)), "w"))
    df = spark.createDataFrame(rows, "line_id long, event_ms long, word string")
    got = {r.line_id: r.late for r in mark_late(df, chunk_rows=50).collect()}
    latest = None
    for line_id, ms, _ in rows:
        end = (ms // 20_000) * 20_000 + 20_000
        want = latest is not None and end <= latest - 10_000 + 1
        assert got[line_id] == want, line_id
        latest = ms if latest is None else max(latest, ms)


def test_short_chunks_change_nothing(spark, sf001):
    """Sessions, next views and histories that cross many chunks equal the statements over whole tables."""
    from tests.oracle import assert_same_rows, duck
    from tidewater.operators.sequence import gap_sessions, successor_pairs, value_history
    con = duck(sf001)
    events = spark.createDataFrame([(u, t) for u in "ab" for t in (0, 5, 5, 15, 26, 27, 90, 101)], "u string, t long")
    sessions = gap_sessions(events, "u", "t", 10, F.floor(F.col("t") / 7))
    assert sorted(map(tuple, sessions.where("u = 'a'").collect())) == [("a", 0, 15, 4), ("a", 26, 27, 2), ("a", 90, 90, 1), ("a", 101, 101, 1)]
    views = spark.read.parquet(f"{sf001}/user_behavior.parquet").where("behavior = 'pv'")
    pairs = successor_pairs(views, "user_id", "epoch_s", "item_id", F.floor(F.col("epoch_s") / 100))
    assert_same_rows(pairs, con, """SELECT * FROM (SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY epoch_s, item_id) AS n
                                    FROM user_behavior WHERE behavior = 'pv') WHERE n IS NOT NULL""")
    changes = spark.createDataFrame([("a", None, "x", None), ("a", 1, "x", None), ("a", 2, None, 3), ("a", 3, "y", 3), ("b", 9, None, None)],
                                    "k string, s long, name string, age int")
    history = value_history(changes, "k", "s", ["name", "age"], F.floor(F.col("s") / 2))
    assert {tuple(r) for r in history.collect()} == {("a", None, "x", None), ("a", 2, "x", 3), ("a", 3, "y", 3), ("b", 9, None, None)}
