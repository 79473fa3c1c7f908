import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tidewater.operators.ranking import contenders, top_n_per_group
from tidewater.operators.windows import sliding_window_counts, window_sums
from tidewater.plans import hot_items
from tidewater.schemas import USER_BEHAVIOR

# Behaviour rows made up for the test: (user, item, category, behavior, epoch seconds).
BEHAVIOR = [(1, 10, 1, "pv", 0), (2, 10, 1, "pv", 10), (3, 20, 1, "pv", 20), (4, 30, 2, "pv", 30),
            (5, 30, 2, "buy", 40), (6, 40, 2, "pv", 299), (7, 40, 2, "pv", 300), (8, 40, 2, "pv", 310),
            (9, 50, None, "PV", 20), (10, 50, None, " pv", 20), (11, 50, None, None, 20), (12, 50, 3, "", 20)]


def _utc(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def test_hot_items_ranking(spark):
    df = spark.createDataFrame(BEHAVIOR, USER_BEHAVIOR)
    ranked = hot_items.rank_items(hot_items.item_view_counts(df)).collect()
    got = {}
    for r in ranked:
        got.setdefault(r.window_end, []).append((r.rank, r.item_id, r.view_count))
    assert len(ranked) == 37 and len(got) == 13
    assert sorted(got[_utc(300)]) == [(1, 10, 2), (2, 20, 1), (3, 30, 1)]
    for end in range(600, 3601, 300):
        assert sorted(got[_utc(end)]) == [(1, 40, 3), (2, 10, 2), (3, 20, 1)]
    assert got[_utc(3900)] == [(1, 40, 2)]


def test_report_text(spark):
    df = spark.createDataFrame(BEHAVIOR, USER_BEHAVIOR)
    reports = {r.window_end: r.report for r in
               hot_items.leaderboard_report(hot_items.rank_items(hot_items.item_view_counts(df))).collect()}
    rule = "=" * 36
    assert reports[_utc(3900)] == f"{rule}\ntime: 1970-01-01 01:05:00\nNo1:  item=40  views=2\n{rule}\n\n"
    assert reports[_utc(300)].splitlines()[2:5] == ["No1:  item=10  views=2", "No2:  item=20  views=1",
                                                     "No3:  item=30  views=1"]


def test_sliding_counts_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1, 2, 3, 1, 1]), rng.randint(-5000, 20000)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k long, t long")
    got = Counter({(r.window_start, r.k): r["count"]
                   for r in sliding_window_counts(df, ["k"], "t", 600, 150).collect()})
    want = Counter()
    for k, t in rows:
        first = (t // 150) * 150 - 600 + 150
        for start in range(first, t + 1, 150):
            want[(start, k)] += 1
    assert got == want
    assert sum(got.values()) == 4 * len(rows)


def test_window_sums_of_repeated_and_odd_buckets(spark):
    # Made up for the test: buckets that come twice, touch or lie apart, and rows without a key or a time.
    rows = [(1, 0, 2), (1, 0, 3), (1, 150, 1), (1, 600, 4), (1, 5000, 1), (None, 150, 7), (None, 300, 1), (2, None, 9), (2, -450, 1)]
    df = spark.createDataFrame(rows, "k long, b long, n long")
    want = Counter()
    for k, b, n in rows:
        for start in range(b - 450, b + 1, 150) if b is not None else ():
            want[(start, k)] += n
    got = [((r.window_start, r.k), r.n) for r in window_sums(df, ["k"], "b", "n", 600, 150).collect()]
    assert len(got) == len(want) and dict(got) == want
    assert window_sums(df.limit(0), ["k"], "b", "n", 600, 150).count() == 0


def test_contenders_keep_all_that_a_ranking_needs(spark):
    rng = random.Random(3)
    rows = [(g, i, rng.choice([1, 1, 1, 2, 2, 3, 9])) for g in range(30) for i in range(rng.choice([1, 2, 3, 40]))]
    df = spark.createDataFrame(rows, "g long, i long, v long")
    order = [F.desc("v"), F.asc("i")]
    kept = contenders(df, ["g"], "v", 3)
    assert sorted(top_n_per_group(kept, ["g"], order, 3).collect()) == sorted(top_n_per_group(df, ["g"], order, 3).collect())
    want = [r for r in rows if sum(v > r[2] for g, _, v in rows if g == r[0]) < 3]
    assert sorted(map(tuple, kept.collect())) == sorted(want) and len(want) < len(rows)


def test_tumbling_counts_when_slide_equals_size(spark):
    df = spark.createDataFrame([(1, -1), (1, 0), (1, 19999), (1, 20000)], "k long, t long")
    got = {(r.window_start, r.window_end): r["count"]
           for r in sliding_window_counts(df, ["k"], "t", 20000, 20000).collect()}
    assert got == {(-20000, 0): 1, (0, 20000): 2, (20000, 40000): 1}


def test_distinct_viewers_within_bound(spark, sf001):
    behavior = hot_items.read_behavior(spark, sf001)
    approx = hot_items.distinct_viewers(behavior)
    views = hot_items.page_views(behavior).select(
        "item_id", "user_id", F.explode(F.sequence(
            F.col("epoch_s") - F.pmod("epoch_s", F.lit(300)) - 3300,
            F.col("epoch_s") - F.pmod("epoch_s", F.lit(300)), F.lit(300).cast("long"))).alias("ws"))
    exact = views.groupBy(F.timestamp_seconds("ws").alias("window_start"), "item_id").agg(
        F.countDistinct("user_id").alias("exact"))
    joined = exact.join(approx, ["window_start", "item_id"], "full_outer")
    bad = joined.where(F.col("exact").isNull() | F.col("approx_viewers").isNull()
                       | (F.abs(F.col("approx_viewers") - F.col("exact")) > F.ceil(F.col("exact") * 0.05))
                       | (F.col("approx_viewers") < 1))
    assert bad.count() == 0


def test_arrival_order_drops_late_views(spark):
    # Ascending-time log made up for the test; the last row arrives after its windows fired.
    rows = [(1, 10, 1, "pv", 0), (2, 20, 1, "pv", 4000), (3, 10, 1, "pv", 100)]
    df = spark.createDataFrame(rows, USER_BEHAVIOR)
    ordered = df.select("*", F.lit("f").alias("_file"),
                        F.monotonically_increasing_id().alias("_row"))
    counts = {(r.window_end, r.item_id): r.view_count
              for r in hot_items.views_kept_in_arrival_order(ordered).collect()}
    # Item 10's second view (t=100) falls in windows ending 300..3600; those ending
    # at or before 4000 had fired when it arrived, so none keep it.
    assert counts[(_utc(300), 10)] == 1
    assert all(v == 1 for (end, item), v in counts.items() if item == 10)


def test_report_time_is_utc_whatever_the_session_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        first = hot_items.hot_items_report(spark, sf001).orderBy("window_end").first()
        assert first.report.splitlines()[1] == "time: 2025-11-24 00:05:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_arrival_order_drops_match_sequential_simulation(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    rng = random.Random(5)
    files, t = [], 10_000
    for f in range(3):
        rows = []
        for _ in range(150):
            t += rng.randint(0, 400)
            late = rng.random() < 0.15
            rows.append((rng.randint(1, 9), rng.choice([1, 2, 3, 3, 3]), 1,
                         rng.choice(["pv", "pv", "pv", "buy"]), t - (rng.randint(0, 5000) if late else 0)))
        files.append(rows)
        table = pa.table({name: [r[i] for r in rows] for i, name in enumerate(USER_BEHAVIOR.fieldNames())})
        pq.write_table(table, str(tmp_path / f"part-{f}.parquet"))
    ordered = hot_items.arrival_order(spark.read.schema(USER_BEHAVIOR).parquet(str(tmp_path)))
    got = Counter({(r.window_end, r.item_id): r.view_count
                   for r in hot_items.views_kept_in_arrival_order(ordered, chunk_rows=40).collect()})
    want, latest = Counter(), None
    for rows in files:
        for _, item, _, behavior, ts in rows:
            if behavior == "pv":
                first_end = (ts // 300) * 300 + 300
                for end in range(first_end, first_end + 3600, 300):
                    if latest is None or end > latest:
                        want[(_utc(end), item)] += 1
            latest = ts if latest is None else max(latest, ts)
    assert got == want
