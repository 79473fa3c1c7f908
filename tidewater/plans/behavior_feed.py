"""The live behaviour feed: carts left behind, and how late records arrive.

Records arrive in the order of ``ingest_ts``, then ``arrival_id``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidewater.operators.sequence import prefix_aggregates, watermark_before
from tidewater.schemas import ABANDONED_CARTS, BEHAVIOR_FEED
from tidewater.session import fresh_dir, with_state_timers
from tidewater.sinks.batches import batch_writer, read_batches
from tidewater.sources.tables import read_table, stream_table, table_path
from tidewater.streaming.runner import start

CART, PURCHASE = "cart", "buy"
WAIT = timedelta(days=1)
# Arrival time, and range of lags, that one task looks at.
ARRIVAL_CHUNK_SECONDS = 60
LAG_CHUNK_SECONDS = 1 << 16


# ---------------------------------------------------------------- abandoned carts


class OpenCarts(StatefulProcessor):
    """Carts of one user and item that no purchase has settled yet.

    They are kept in order of arrival, in milliseconds. While there are any, a
    timer is set for the moment at which the oldest has waited long enough.
    Every use of the state is a call from Python to Spark, which costs more than
    the rows of most keys, so the state is left alone where nothing changes.
    """

    def __init__(self, wait_ms: int):
        self.wait_ms = wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.carts = handle.getListState("carts", "carted_ms long, arrival_id long")

    def _keep(self, carts: list[tuple[int, int]]) -> None:
        if carts:
            self.carts.put(carts)
            self.handle.registerTimer(carts[0][0] + self.wait_ms)
        else:
            self.carts.clear()

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        events = sorted((r.ms, r.arrival_id, r.bought) for r in rows)
        if not any(bought for _, _, bought in events):
            # Carts alone leave the earlier ones as they are, so those aren't read.
            self.carts.appendList([(ms, arrival_id) for ms, arrival_id, _ in events])
            self.handle.registerTimer(events[0][0] + self.wait_ms)
            return iter(())
        kept = [tuple(c) for c in self.carts.get()]
        carts = kept.copy()
        for ms, arrival_id, bought in events:
            if bought:
                # A purchase settles all carts but those that are too old; they stay until their timer.
                del carts[bisect_left(carts, (ms - self.wait_ms,)):]
            else:
                carts.append((ms, arrival_id))
        if carts != kept:
            self._keep(carts)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        carts = [tuple(c) for c in self.carts.get()]
        due = bisect_left(carts, (timerValues.getCurrentWatermarkInMs() - self.wait_ms + 1,))
        if due:
            self._keep(carts[due:])
        for ms, arrival_id in carts[:due]:
            yield Row(arrival_id=arrival_id, user_id=key[0], item_id=key[1], carted_ms=ms)


def start_abandoned_carts(spark: SparkSession, source: str, out: str, checkpoint: str, wait: timedelta = WAIT,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each cart once that no purchase of the item followed within ``wait``.

    A cart is judged when any record arrives more than ``wait`` after it. Files
    must land in order of arrival; how they are cut into batches makes no
    difference. Spark's state store holds the undecided carts, so a batch costs
    what its own records and the carts that fall due cost.
    """
    # One millisecond behind, so that records of the newest moment aren't late in the next batch.
    feed = stream_table(with_state_timers(spark), source, BEHAVIOR_FEED, max_files_per_trigger) \
        .withWatermark("ingest_ts", "1 millisecond")
    # The condition names the time, or Spark would filter first and the clock would miss all other records.
    events = feed.where(F.when(F.col("behavior").isin(CART, PURCHASE), F.col("ingest_ts")).isNotNull()).select(
        "user_id", "item_id", "arrival_id", "ingest_ts", F.unix_millis("ingest_ts").alias("ms"),
        (F.col("behavior") == PURCHASE).alias("bought"))
    left = events.groupBy("user_id", "item_id").transformWithState(
        OpenCarts(wait // timedelta(milliseconds=1)), "arrival_id long, user_id long, item_id long, carted_ms long", "append", "eventTime")
    return start(left.select("arrival_id", "user_id", "item_id", F.timestamp_millis("carted_ms").alias("carted_at")),
                 checkpoint, batch_writer=batch_writer(out), trigger=trigger)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts whose item the user did not buy within a day, over the whole feed read as a stream."""
    run = fresh_dir(spark, "abandoned-carts")
    start_abandoned_carts(spark, table_path(data_dir, "behavior_feed"), f"{run}/carts", f"{run}/checkpoint").awaitTermination()
    return read_batches(spark, f"{run}/carts", ABANDONED_CARTS).drop("batch_id")


# ---------------------------------------------------------------- lateness


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records lag behind the newest event time seen before them, by seconds of lag.

    ``rows_beyond`` and ``share_beyond`` say what a job would find late that tolerates ``lag_s`` seconds of disorder.
    """
    feed = read_table(spark, data_dir, "behavior_feed", BEHAVIOR_FEED).select("arrival_id", "ingest_ts", "epoch_s")
    marked = watermark_before(feed, ["ingest_ts", "arrival_id"], F.floor(F.unix_seconds("ingest_ts") / ARRIVAL_CHUNK_SECONDS),
                              "epoch_s", 0, "newest")
    lag = F.greatest(F.coalesce(F.col("newest") - F.col("epoch_s"), F.lit(0)), F.lit(0))
    counts = marked.groupBy(lag.alias("lag_s")).agg(F.count(F.lit(1)).alias("row_count"))
    beyond = prefix_aggregates(counts, [], [F.desc("lag_s")], -F.floor(F.col("lag_s") / LAG_CHUNK_SECONDS),
                               {"rows_beyond": ("sum", "row_count")})
    return beyond.crossJoin(feed.agg(F.count(F.lit(1)).alias("n"))).select(
        "lag_s", "row_count", F.coalesce("rows_beyond", F.lit(0)).alias("rows_beyond"),
        (F.coalesce("rows_beyond", F.lit(0)) / F.col("n")).alias("share_beyond"))


# ---------------------------------------------------------------- result statements
# DuckDB statements over the table ``behavior_feed`` stating what the jobs return.

ABANDONED_CARTS_SQL = """
SELECT arrival_id, user_id, item_id, ingest_ts AS carted_at
FROM behavior_feed c
WHERE behavior = 'cart' AND ingest_ts + INTERVAL 1 DAY < (SELECT max(ingest_ts) FROM behavior_feed)
  AND NOT EXISTS (SELECT 1 FROM behavior_feed b
                  WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
                    AND (b.ingest_ts, b.arrival_id) > (c.ingest_ts, c.arrival_id) AND b.ingest_ts <= c.ingest_ts + INTERVAL 1 DAY)
"""

FEED_LATENESS_PROFILE_SQL = """
WITH f AS (SELECT epoch_s, max(epoch_s) OVER (ORDER BY ingest_ts, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM behavior_feed),
     c AS (SELECT greatest(coalesce(newest - epoch_s, 0), 0) AS lag_s, count(*) AS row_count FROM f GROUP BY ALL)
SELECT a.lag_s, a.row_count, CAST(coalesce(sum(b.row_count), 0) AS BIGINT) AS rows_beyond,
       coalesce(sum(b.row_count), 0) / (SELECT count(*) FROM behavior_feed) AS share_beyond
FROM c a LEFT JOIN c b ON b.lag_s > a.lag_s GROUP BY a.lag_s, a.row_count
"""
