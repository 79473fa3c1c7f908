"""Hot items: the most viewed items in sliding one-hour windows of the behaviour log.

A view is a row whose ``behavior`` is exactly 'pv'. Windows last one hour,
start every five minutes on epoch-aligned boundaries and are half-open, so
each view counts in twelve windows. Within a window items are ranked by views,
ties going to the smaller item id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from tidewater.functions.time import event_time
from tidewater.operators.ranking import contenders, leaderboard_report, top_n_per_group
from tidewater.operators.relational import filter_equals
from tidewater.operators.sequence import CHUNK_ROWS, watermark_before
from tidewater.operators.windows import (bucket_start, seconds_to_timestamps, sliding_window_counts,
                                         window_sums)
from tidewater.schemas import BEHAVIOR_FEED, USER_BEHAVIOR
from tidewater.session import ensure_utc, fresh_dir
from tidewater.sinks.batches import read_batches, write_batch
from tidewater.sources.files import read_typed_csv
from tidewater.sources.tables import read_table, stream_table, table_path
from tidewater.streaming.runner import open_window_state, start
from tidewater.streaming.snapshots import latest_version, read_snapshot, snapshot_writer

VIEW = "pv"
WINDOW_SECONDS = 3600
SLIDE_SECONDS = 300
TOP_N = 3
RANKING = StructType([StructField("window_end", TimestampType()), StructField("rank", IntegerType()),
                      StructField("item_id", LongType()), StructField("view_count", LongType())])
# Rows may arrive this much behind rows with later event time.
DISORDER = "2 hours"


def read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_behavior", USER_BEHAVIOR)


def page_views(behavior: DataFrame) -> DataFrame:
    return filter_equals(behavior, "behavior", VIEW)


def item_view_counts(behavior: DataFrame) -> DataFrame:
    """``window_start, window_end, item_id, view_count`` for every window and viewed item."""
    views = page_views(behavior).select("item_id", "epoch_s")
    counts = sliding_window_counts(views, ["item_id"], "epoch_s", WINDOW_SECONDS, SLIDE_SECONDS, "view_count")
    return seconds_to_timestamps(counts)


def rank_items(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` items of each window: ``window_end, rank, item_id, view_count``."""
    ranked = top_n_per_group(counts, ["window_end"], [F.desc("view_count"), F.asc("item_id")], n)
    return ranked.select("window_end", "rank", "item_id", "view_count")


def item_window_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """View count of every item in every sliding one-hour window."""
    return item_view_counts(read_behavior(spark, data_dir))


def hot_items_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most viewed items of every sliding one-hour window."""
    return rank_items(contenders(item_view_counts(read_behavior(spark, data_dir)), ["window_end"], "view_count", TOP_N))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable text block per window with its top three items."""
    ensure_utc(spark)
    return leaderboard_report(hot_items_top3(spark, data_dir))


# Register precision of the HyperLogLog sketches: 2^14 registers, about 0.8%
# relative standard error.
SKETCH_LG_K = 14


def distinct_viewers(behavior: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct users per item and sliding window.

    One sketch is built per item and five-minute bucket. The windows that start
    in one hour need the buckets of that hour and the next, so a sketch goes to
    two places at most and is merged there into the twelve windows covering it.
    """
    views = page_views(behavior)
    per_bucket = (views.groupBy("item_id", bucket_start("epoch_s", SLIDE_SECONDS).alias("_bucket"))
                  .agg(F.hll_sketch_agg("user_id", lg_k).alias("_sketch")))
    hours = F.array_distinct(F.array(*[bucket_start(F.col("_bucket") - back, WINDOW_SECONDS)
                                       for back in (0, WINDOW_SECONDS - SLIDE_SECONDS)]))
    per_hour = (per_bucket.select("item_id", F.explode(hours).alias("_hour"), F.struct("_bucket", "_sketch").alias("_part"))
                .groupBy("item_id", "_hour").agg(F.collect_list("_part").alias("_parts")))
    starts = F.sequence(F.col("_hour"), F.col("_hour") + (WINDOW_SECONDS - SLIDE_SECONDS), F.lit(SLIDE_SECONDS).cast("long"))

    def inside(start: Column) -> Column:
        return F.transform(F.filter("_parts", lambda p: (p["_bucket"] >= start) & (p["_bucket"] < start + WINDOW_SECONDS)),
                           lambda p: p["_sketch"])

    def merged(sketches: Column) -> Column:
        return F.aggregate(F.slice(sketches, 2, F.lit(WINDOW_SECONDS // SLIDE_SECONDS)), F.get(sketches, F.lit(0)), lambda a, b: F.hll_union(a, b))

    per_window = per_hour.select("item_id", F.inline(F.transform(starts, lambda start: F.struct(
        start.alias("window_start"), F.hll_sketch_estimate(merged(inside(start))).alias("approx_viewers")))))
    return seconds_to_timestamps(per_window.where("approx_viewers IS NOT NULL").select(
        "window_start", (F.col("window_start") + WINDOW_SECONDS).alias("window_end"), "item_id", "approx_viewers"))


def item_window_distinct_viewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct viewers of each item in each sliding window."""
    return distinct_viewers(read_behavior(spark, data_dir))


def arrival_order(behavior_files: DataFrame) -> DataFrame:
    """Add the arrival position of each row: its file, then its row within the file.

    Landed files are taken in name order, so they must be named in landing order.
    """
    return behavior_files.select("*", F.col("_metadata.file_path").alias("_file"),
                                 F.col("_metadata.row_index").alias("_row"))


def views_kept_in_arrival_order(ordered: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Window counts when time is assumed ascending and late rows are dropped.

    The watermark before a row is the greatest event time of all earlier rows
    (minus 1 ms). A window has fired once the watermark reaches its last
    millisecond, i.e. once its end is at most the greatest earlier time; a
    late view is dropped from every window that has already fired and counted
    in the others. ``ordered`` needs the ``_file`` and ``_row`` arrival columns.
    """
    chunk = F.struct(F.col("_file"), F.floor(F.col("_row") / chunk_rows))
    counts = _open_window_counts(watermark_before(ordered, ["_file", "_row"], chunk, "epoch_s", 0, "_latest_before"))
    return seconds_to_timestamps(counts.select(
        "window_start", (F.col("window_start") + WINDOW_SECONDS).alias("window_end"), "item_id", "view_count"))


def _open_window_counts(marked: DataFrame) -> DataFrame:
    """``window_start, item_id, view_count`` over the windows still open when each view arrived.

    ``_latest_before`` is the greatest event time of all rows that arrived earlier.
    """
    views = page_views(marked).select("item_id", "epoch_s", "_latest_before",
                                      bucket_start("epoch_s", SLIDE_SECONDS).alias("_bucket"))
    per_row = WINDOW_SECONDS // SLIDE_SECONDS
    # Window k of a row (k = 0 newest start) ends at bucket + size - k*slide; it
    # is still open while that end exceeds the greatest earlier time.
    open_windows = F.when(
        F.col("_latest_before").isNull(), F.lit(per_row)).otherwise(
        F.least(F.lit(per_row), F.greatest(F.lit(0), F.ceil(
            (F.col("_bucket") + WINDOW_SECONDS - F.col("_latest_before")) / SLIDE_SECONDS)))).cast("int")
    per_bucket = (views.groupBy("item_id", "_bucket", open_windows.alias("_open"))
                  .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_open") > 0))
    exploded = per_bucket.select(
        "item_id", "_n",
        F.explode(F.sequence(F.col("_bucket") - (F.col("_open") - 1) * SLIDE_SECONDS, F.col("_bucket"),
                             F.lit(SLIDE_SECONDS).cast("long"))).alias("window_start"))
    return exploded.groupBy("window_start", "item_id").agg(F.sum("_n").alias("view_count"))


def hot_items_arrival_order_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items as a job assuming ascending event time computes them: rows that
    arrive after their windows fired are lost to those windows."""
    ordered = arrival_order(spark.read.parquet(table_path(data_dir, "user_behavior")))
    return rank_items(views_kept_in_arrival_order(ordered))


def ingest_behavior_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load headerless behaviour CSV in the fixed field order into a Parquet table.

    Malformed lines fail the job with an error naming the file.
    """
    read_typed_csv(spark, csv_path, USER_BEHAVIOR).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- streaming
#
# The stream keeps state per (item, five-minute bucket), not per (item, window):
# twelve times less state than sliding windows. A bucket's count leaves the
# aggregation once, when the watermark passes the bucket's end. A window is final
# once the watermark passes its end; each micro-batch ranks the windows whose end
# lies between the greatest bucket end emitted before it and the greatest emitted
# now. The buckets that later windows still need, about an hour's, are published
# beside the checkpoint, so a batch reads as much after a year as after a day.


def _bucket_counts(stream: DataFrame, disorder: str) -> DataFrame:
    views = page_views(stream).select("item_id", event_time("epoch_s", "s").alias("ts"))
    return (views.withWatermark("ts", disorder)
            .groupBy(F.window("ts", f"{SLIDE_SECONDS} seconds"), "item_id")
            .agg(F.count(F.lit(1)).alias("n")))


def _recent_buckets(before: DataFrame | None, counts: DataFrame) -> DataFrame:
    """Buckets that windows ending after the last ranked one need: ``bucket, item_id, n, after, upto``.

    ``after`` is the end of the last window ranked by earlier batches, ``upto`` that
    of the last one which this batch makes final.
    """
    new = counts.select(F.unix_seconds(F.col("window.start")).alias("bucket"), "item_id", F.col("n").cast("long").alias("n"))
    newest = new.agg((F.max("bucket") + SLIDE_SECONDS).alias("newest"))
    # The single row of bounds is what goes to every task. Spark can't tell the size of a micro-batch and might send the counts.
    if before is None:
        return new.crossJoin(F.broadcast(newest.select(F.lit(None).cast("long").alias("after"), F.col("newest").alias("upto"))))
    last = before.agg(F.max("upto").alias("after"))
    kept = before.where(F.col("bucket") > F.col("upto") - WINDOW_SECONDS).select("bucket", "item_id", "n")
    bounds = last.crossJoin(F.broadcast(newest)).select("after", F.greatest("after", "newest").alias("upto"))
    return new.unionByName(kept).crossJoin(F.broadcast(bounds))


def _windows_made_final(buckets: DataFrame) -> DataFrame:
    """Ranked windows that end after ``after`` and no later than ``upto``."""
    sums = window_sums(buckets, ["item_id", "after", "upto"], "bucket", "n", WINDOW_SECONDS, SLIDE_SECONDS)
    counts = (sums.select((F.col("window_start") + WINDOW_SECONDS).alias("window_end"), "item_id", F.col("n").alias("view_count"), "after", "upto")
              .where((F.col("window_end") <= F.col("upto")) & (F.col("after").isNull() | (F.col("window_end") > F.col("after"))))
              .select(F.timestamp_seconds("window_end").alias("window_end"), "item_id", "view_count"))
    return rank_items(contenders(counts, ["window_end"], "view_count", TOP_N))


def start_hot_items_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           disorder: str = DISORDER, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rank hot items continuously from behaviour files landing in ``source``.

    Rows may arrive up to ``disorder`` behind later event times (the
    watermark is the greatest event time minus ``disorder``). Rankings are
    written per batch under ``out``; recent bucket counts live beside the
    checkpoint. Every output is written once per batch (see ``sinks.batches``).
    """
    counts = _bucket_counts(stream_table(spark, source, USER_BEHAVIOR, max_files_per_trigger), disorder)
    state = f"{checkpoint}/_buckets"

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshot_writer(state, _recent_buckets)(batch, batch_id)
        if latest_version(batch.sparkSession, state, before=batch_id + 1) == batch_id:
            write_batch(_windows_made_final(read_snapshot(batch.sparkSession, state, before=batch_id + 1)), out, batch_id)

    return start(counts, checkpoint, batch_writer=write, trigger=trigger)


def drain_hot_items(spark: SparkSession, checkpoint: str, out: str) -> None:
    """Rank the windows not yet ranked when a bounded input has ended.

    These are the windows ending after the last ranked one; their buckets are
    the published ones plus those the aggregation still holds open.
    """
    held = open_window_state(spark, checkpoint)
    count_col = [c for c in held.columns if c not in ("window", "item_id")][0]
    # Opening the state store costs more than its rows, so they are read once.
    counts = held.select("window", "item_id", F.col(count_col).alias("n")).persist()
    try:
        remaining = _recent_buckets(read_snapshot(spark, f"{checkpoint}/_buckets"), counts).withColumn("upto", F.lit(1 << 62))
        write_batch(_windows_made_final(remaining), out, _drain_batch_id(spark, checkpoint))
    finally:
        counts.unpersist()


def _drain_batch_id(spark: SparkSession, checkpoint: str) -> int:
    meta = spark.read.format("state-metadata").load(checkpoint)
    return int(meta.agg(F.max("maxBatchId")).first()[0]) + 1


def hot_items_stream_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behaviour log as a stream, rank every window once, and drain at the end."""
    run = fresh_dir(spark, "hot-items-stream")
    q = start_hot_items_stream(spark, table_path(data_dir, "user_behavior"), f"{run}/ranking", f"{run}/checkpoint")
    q.awaitTermination()
    drain_hot_items(spark, f"{run}/checkpoint", f"{run}/ranking")
    return read_batches(spark, f"{run}/ranking").drop("batch_id")


# ---------------------------------------------------------------- ascending time
#
# Here the clock is the greatest event time so far and moves with every record,
# not once per micro-batch. A micro-batch works out the clock before each of its
# rows in arrival order, starting from where the last batch left it, and adds
# its views to the windows open at that moment. Counts of open windows and the
# clock are published together, as one version per batch.

# Arrival time that one task looks at when it works out the clock.
ARRIVAL_CHUNK_SECONDS = 60


def _advance(batch: DataFrame, before: DataFrame | None) -> DataFrame:
    """Window counts and the clock after a batch: ``window_start, item_id, view_count, clock``.

    The row without a window carries the clock alone.
    """
    chunk = F.floor(F.unix_seconds("ingest_ts") / ARRIVAL_CHUNK_SECONDS)
    marked = watermark_before(batch, ["ingest_ts", "arrival_id"], chunk, "epoch_s", 0, "_latest_before")
    clocks = batch.agg(F.max("epoch_s").alias("clock"))
    if before is not None:
        last = before.agg(F.max("clock").alias("clock"))
        marked = marked.crossJoin(F.broadcast(last)).withColumn("_latest_before", F.greatest("_latest_before", "clock")).drop("clock")
        clocks = clocks.unionByName(last).agg(F.max("clock").alias("clock"))
    counts = _open_window_counts(marked)
    if before is not None:
        # Windows that the last batch closed have been ranked.
        counts = counts.unionByName(before.where(F.col("window_start") + WINDOW_SECONDS > F.col("clock")).drop("clock")) \
            .groupBy("window_start", "item_id").agg(F.sum("view_count").alias("view_count"))
    nothing = F.lit(None).cast("long")
    return counts.crossJoin(F.broadcast(clocks)).unionByName(clocks.select(
        nothing.alias("window_start"), nothing.alias("item_id"), nothing.alias("view_count"), "clock"))


def _ranked_windows(state: DataFrame, closed: bool) -> DataFrame:
    """Rankings of the windows that the clock has closed, or of those still open."""
    end = F.col("window_start") + WINDOW_SECONDS
    return rank_items(state.where((end <= F.col("clock")) == closed).select(
        F.timestamp_seconds(end).alias("window_end"), "item_id", "view_count"))


def start_ascending_hot_items(spark: SparkSession, source: str, out: str, state: str, checkpoint: str,
                              trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rank hot items live on the assumption that event times never fall.

    A window closes as soon as any row at or after its end arrives; a view that
    comes later is left out of that window only. Each ranking is written once,
    in the batch that closed its window. Files must land in order of arrival; how
    they are cut into batches makes no difference.
    """
    feed = stream_table(spark, source, BEHAVIOR_FEED, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshot_writer(state, lambda before, rows: _advance(rows, before))(batch, batch_id)
        # A batch without rows publishes nothing, and its predecessor's windows have been ranked.
        if latest_version(batch.sparkSession, state, before=batch_id + 1) == batch_id:
            write_batch(_ranked_windows(read_snapshot(batch.sparkSession, state, before=batch_id + 1), True), out, batch_id)

    return start(feed, checkpoint, batch_writer=write, trigger=trigger)


def drain_ascending_hot_items(spark: SparkSession, state: str, out: str) -> None:
    """Rank the windows still open when a bounded feed has ended."""
    last = latest_version(spark, state)
    if last is not None:
        write_batch(_ranked_windows(read_snapshot(spark, state), False), out, last + 1)


def hot_items_ascending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking of a live job that takes event times to be ascending, over the whole behaviour feed."""
    run = fresh_dir(spark, "hot-items-ascending")
    start_ascending_hot_items(spark, table_path(data_dir, "behavior_feed"), f"{run}/ranking", f"{run}/state",
                              f"{run}/checkpoint").awaitTermination()
    drain_ascending_hot_items(spark, f"{run}/state", f"{run}/ranking")
    return read_batches(spark, f"{run}/ranking", RANKING).drop("batch_id")


# ---------------------------------------------------------------- result statements
# DuckDB statements over the table ``user_behavior`` stating what the batch jobs return.

ITEM_WINDOW_VIEW_COUNTS_SQL = """
WITH v AS (SELECT item_id, CAST(floor(epoch_s / 300.0) AS BIGINT) * 300 AS b
           FROM user_behavior WHERE behavior = 'pv'),
     w AS (SELECT item_id, b - k * 300 AS ws FROM v, range(0, 12) t(k))
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 3600) * 1000000) AS window_end,
       item_id, count(*) AS view_count
FROM w GROUP BY ws, item_id
"""

HOT_ITEMS_TOP3_SQL = """
WITH v AS (SELECT item_id, CAST(floor(epoch_s / 300.0) AS BIGINT) * 300 AS b
           FROM user_behavior WHERE behavior = 'pv'),
     w AS (SELECT item_id, b - k * 300 AS ws FROM v, range(0, 12) t(k)),
     c AS (SELECT ws, item_id, count(*) AS view_count FROM w GROUP BY ws, item_id)
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM c QUALIFY rank <= 3
"""

# Over the table ``behavior_feed``.
HOT_ITEMS_ASCENDING_STREAM_SQL = """
WITH f AS (SELECT *, max(epoch_s) OVER (ORDER BY ingest_ts, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
           FROM behavior_feed),
     v AS (SELECT item_id, clock, CAST(floor(epoch_s / 300.0) AS BIGINT) * 300 AS b FROM f WHERE behavior = 'pv'),
     w AS (SELECT item_id, clock, b - k * 300 AS ws FROM v, range(0, 12) t(k)),
     c AS (SELECT ws, item_id, count(*) AS view_count FROM w WHERE clock IS NULL OR clock < ws + 3600 GROUP BY ws, item_id)
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM c QUALIFY rank <= 3
"""

HOT_ITEMS_REPORT_SQL = """
WITH v AS (SELECT item_id, CAST(floor(epoch_s / 300.0) AS BIGINT) * 300 AS b
           FROM user_behavior WHERE behavior = 'pv'),
     w AS (SELECT item_id, b - k * 300 AS ws FROM v, range(0, 12) t(k)),
     c AS (SELECT ws, item_id, count(*) AS view_count FROM w GROUP BY ws, item_id),
     r AS (SELECT ws, item_id, view_count,
                  row_number() OVER (PARTITION BY ws ORDER BY view_count DESC, item_id) AS rank
           FROM c QUALIFY rank <= 3)
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end,
       repeat('=', 36) || chr(10) || 'time: ' || strftime(make_timestamp((ws + 3600) * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('No' || rank || ':  item=' || item_id || '  views=' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM r GROUP BY ws
"""
