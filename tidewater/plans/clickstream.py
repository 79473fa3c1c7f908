"""Clickstream: decoding news-app events and keeping per-event statistics.

Each message of the clickstream topic is ``{"content": C}`` where C is an
object, or a JSON string holding one, with ``time`` (epoch milliseconds),
``event`` and ``properties.userId``. A message is identified by its offset;
redelivered copies repeat the whole row.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.json_decode import with_news_event
from tidewater.functions.text import join_fields
from tidewater.functions.time import hour_bucket
from tidewater.operators.relational import count_non_null, drop_copies, drop_redelivered, max_and_count, split_on_error
from tidewater.operators.sequence import CHUNK_ROWS, gap_sessions, retract_changelog
from tidewater.operators.windows import bucket_start, millis_to_timestamps
from tidewater.plans.ab_views import start_raw_landing
from tidewater.schemas import ARCHIVED_EVENTS, NEWS_MESSAGES
from tidewater.session import ensure_utc, fresh_dir
from tidewater.sinks.batches import batch_writer, fan_out, latest_per_key, read_batches, write_batch
from tidewater.sinks.files import delimited_batch_writer, read_delimited_batches
from tidewater.sources.tables import read_table, stream_table, table_path
from tidewater.streaming.runner import open_window_state, start
from tidewater.streaming.snapshots import read_snapshot, snapshot_writer

MESSAGE_KEY = ["offset"]
CLICK = "AppClick"
# Time given to a message without one.
MISSING_TIME = 1
# Tumbling event-time windows of the per-event time sums, in milliseconds.
TIME_SUM_WINDOW_MS = 20_000
# Clock by whose hours events are archived.
ARCHIVE_ZONE = "+05:00"

Decoded = namedtuple("Decoded", ["rows", "quarantine"])
EVENT_COLUMNS = ["userid", "event", "epoch_ms"]


def read_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_messages", NEWS_MESSAGES)


def decode_news(messages: DataFrame) -> Decoded:
    """Split messages into decoded events and a quarantine with the reason."""
    d = with_news_event(messages)
    keep = [c for c in messages.columns if c != "value"]
    return Decoded(*split_on_error(d, "_d", keep, EVENT_COLUMNS, messages.columns))


def decoded_events(messages: DataFrame) -> DataFrame:
    """One decoded event per message: ``offset, ingest_ts, userid, event, epoch_ms``.

    In batch, copies are dropped after decoding, on the narrow decoded rows; a
    stream drops them first, remembering messages for a week.
    """
    if messages.isStreaming:
        return decode_news(drop_redelivered(messages, MESSAGE_KEY)).rows
    return drop_copies(decode_news(messages).rows)


def parse_news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable clickstream message as user id, event and event time."""
    return decoded_events(read_news(spark, data_dir)).select("offset", *EVENT_COLUMNS)


def news_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream messages that do not decode, with offset, value and reason."""
    return drop_copies(decode_news(read_news(spark, data_dir)).quarantine)


def with_user(events: DataFrame) -> DataFrame:
    """Events whose user id is present and not the text 'null'."""
    return events.where(F.col("userid").isNotNull() & (F.col("userid") != F.lit("null")))


def valid_clicks(events: DataFrame) -> DataFrame:
    """Clicks with a user and a real event time."""
    return with_user(events).where((F.col("epoch_ms") != MISSING_TIME) & (F.col("event") == CLICK))


# ---------------------------------------------------------------- sessions

# A user's visit ends when nothing comes for longer than this.
SESSION_GAP_MS = 1_800_000
# Time that one task looks at for one user.
SESSION_CHUNK_MS = 6 * 3_600_000


def clickstream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, with their first and last event time and number of events."""
    events = with_user(decoded_events(read_news(spark, data_dir))).where(F.col("epoch_ms") != MISSING_TIME)
    sessions = gap_sessions(events, "userid", "epoch_ms", SESSION_GAP_MS, F.floor(F.col("epoch_ms") / SESSION_CHUNK_MS))
    return sessions.select("userid", F.col("start").alias("start_ms"), F.col("end").alias("end_ms"), "event_count")


# ---------------------------------------------------------------- batch statistics


def event_user_count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, the number of messages carrying any user id (the text 'null' included)."""
    return count_non_null(decoded_events(read_news(spark, data_dir)), ["event"], "userid", "user_count")


def event_stats(events: DataFrame) -> DataFrame:
    """Per event: greatest user id as text and number of events with a user."""
    return max_and_count(with_user(events), ["event"], "userid", "max_userid", "event_count")


def stats_changelog(events: DataFrame, chunk_rows: int = CHUNK_ROWS, carry: tuple[str, ...] = (),
                    initial: DataFrame | None = None) -> DataFrame:
    """Adds and retractions of the per-event statistics, in offset order.

    ``initial`` carries the statistics from before ``events``, per event.
    """
    kept = with_user(events)
    return retract_changelog(kept, ["event"], "offset", F.floor(F.col("offset") / chunk_rows),
                             "userid", "max_userid", "event_count", carry=carry, initial=initial)


def clickstream_stats_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the per-event statistics: 2n-1 changes for an event with n rows."""
    return stats_changelog(decoded_events(read_news(spark, data_dir))).select(
        "seq", "is_add", "event", "max_userid", "event_count")


def stat_lines(changes: DataFrame) -> DataFrame:
    """Render changes as 'max_userid,event,event_count' lines with their arrival hour."""
    return changes.select(F.date_format("ingest_ts", "yyyy-MM-dd--HH").alias("bucket"),
                          join_fields("max_userid", "event", "event_count").alias("line"), "seq", "is_add")


def start_stats_changelog_stream(spark: SparkSession, source: str, changes_out: str, lines_out: str,
                                 state: str, checkpoint: str, trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Continue the statistics changelog batch by batch and write it as hourly Parquet folders.

    Each micro-batch computes its changes with the distributed batch operator,
    starting from the per-event statistics published by the previous batch,
    then writes the changes under ``changes_out/batch_id=<n>`` and the lines
    under ``lines_out/bucket=<hour>/batch_id=<n>`` (each written once, see
    ``sinks.batches``) and publishes the new statistics. Messages must land
    in offset order across micro-batches.
    """
    ensure_utc(spark)
    events = with_user(decoded_events(stream_table(spark, source, NEWS_MESSAGES, max_files_per_trigger)))

    def merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        totals = event_stats(batch)
        if previous is not None:
            totals = totals.unionByName(previous)
        return totals.groupBy("event").agg(F.max("max_userid").alias("max_userid"),
                                           F.sum("event_count").alias("event_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            before = read_snapshot(batch.sparkSession, state, before=batch_id)
            changes = stats_changelog(batch, carry=("ingest_ts",), initial=before)
            changes.persist()
            write_batch(changes.drop("ingest_ts"), changes_out, batch_id)
            # Range partitioning gives each task a contiguous run of hours, so each
            # hour folder gets few files however large the hour is.
            write_batch(stat_lines(changes).repartitionByRange("bucket", "seq"), lines_out, batch_id,
                        partition_by=("bucket",))
            changes.unpersist()
            snapshot_writer(state, merge)(batch, batch_id)
        finally:
            batch.unpersist()

    return start(events, checkpoint, batch_writer=write, trigger=trigger)


def clickstream_stats_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics change lines streamed into Parquet folders, one per arrival hour."""
    run = fresh_dir(spark, "clickstream-hourly")
    start_stats_changelog_stream(spark, table_path(data_dir, "news_messages"), f"{run}/changes", f"{run}/lines",
                                 f"{run}/state", f"{run}/checkpoint").awaitTermination()
    return read_batches(spark, f"{run}/lines").select(F.col("bucket").cast("string"), "line", "seq", "is_add")


def news_event_tumbling_time_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event and 20-second event-time window: events with a user and the sum of their times."""
    events = decoded_events(read_news(spark, data_dir))
    kept = events.where(F.col("userid").isNotNull() & (F.col("epoch_ms") != MISSING_TIME))
    sums = (kept.groupBy(bucket_start("epoch_ms", TIME_SUM_WINDOW_MS).alias("window_start"), "event")
            .agg(F.count(F.lit(1)).alias("event_count"), F.sum("epoch_ms").alias("time_sum")))
    return millis_to_timestamps(sums.select(
        "window_start", (F.col("window_start") + TIME_SUM_WINDOW_MS).alias("window_end"),
        "event", "event_count", "time_sum"))


# ---------------------------------------------------------------- streams


def start_event_time_sums(spark: SparkSession, source: str, out: str, checkpoint: str,
                          allowed_lateness: str = "10 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Per event and 20-second event-time window, count and sum of event times, as a stream.

    Each window is emitted once, when the watermark (greatest event time minus
    ``allowed_lateness``) passes its end; rows arriving later than that are
    dropped by the watermark. ``drain_event_time_sums`` emits what is still
    open when a bounded input ends.
    """
    # One watermark, on event time: copies share offset and event time, so
    # deduplicating on both keeps the dedup state inside the lateness allowance.
    events = decode_news(stream_table(spark, source, NEWS_MESSAGES)).rows
    kept = events.where(F.col("userid").isNotNull() & (F.col("epoch_ms") != MISSING_TIME))
    sums = (kept.withColumn("ts", F.timestamp_millis("epoch_ms")).withWatermark("ts", allowed_lateness)
            .dropDuplicates(["offset", "ts"])
            .groupBy(F.window("ts", f"{TIME_SUM_WINDOW_MS // 1000} seconds"), "event")
            .agg(F.count(F.lit(1)).alias("event_count"), F.sum("epoch_ms").alias("time_sum")))
    return start(sums, checkpoint, batch_writer=batch_writer(out, _flat_time_sums), trigger=trigger)


def _flat_time_sums(sums: DataFrame) -> DataFrame:
    return sums.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       "event", F.col("event_count").cast("long"), F.col("time_sum").cast("long"))


def drain_event_time_sums(spark: SparkSession, checkpoint: str, out: str) -> None:
    """Emit the windows still open when a bounded input has ended."""
    state = open_window_state(spark, checkpoint)
    counts = [c for c in state.columns if c not in ("window", "event")]
    # The aggregation buffer holds the count, then the sum.
    remaining = state.select("window", "event", F.col(counts[0]).alias("event_count"),
                             F.col(counts[1]).alias("time_sum"))
    meta = spark.read.format("state-metadata").load(checkpoint)
    write_batch(_flat_time_sums(remaining), out, int(meta.agg(F.max("maxBatchId")).first()[0]) + 1)


def start_clean_export(spark: SparkSession, source: str, csv_out: str, forward_out: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write valid clicks as headerless CSV and forward the same rows to a second output."""
    clicks = valid_clicks(decoded_events(stream_table(spark, source, NEWS_MESSAGES))).select(*EVENT_COLUMNS)
    return start(clicks, checkpoint, trigger=trigger,
                 batch_writer=fan_out(delimited_batch_writer(csv_out, ","), batch_writer(forward_out)))


def clickstream_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid AppClick events with a user and a time, as exported to CSV."""
    run = fresh_dir(spark, "clickstream-export")
    start_clean_export(spark, table_path(data_dir, "news_messages"), f"{run}/csv", f"{run}/forward",
                       f"{run}/checkpoint").awaitTermination()
    return read_delimited_batches(spark, f"{run}/csv", "userid string, event string, epoch_ms bigint", ",").select(
        *EVENT_COLUMNS)


def start_hourly_archive(spark: SparkSession, source: str, archive: str, quarantine: str, checkpoint: str,
                         zone: str = ARCHIVE_ZONE, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Archive decoded events as Parquet, one folder per arrival hour on the clock of ``zone``.

    Messages that do not decode go to ``quarantine``. Every batch is written once
    to each (see ``sinks.batches``), so a restart neither loses nor repeats any.
    """
    messages = drop_redelivered(stream_table(spark, source, NEWS_MESSAGES, max_files_per_trigger), MESSAGE_KEY)

    def archived(batch: DataFrame, batch_id: int) -> None:
        rows = decode_news(batch).rows.select(hour_bucket("ingest_ts", zone).alias("bucket"), "offset", "ingest_ts", *EVENT_COLUMNS)
        # Neighbouring hours share a task, and a large hour is spread over several.
        write_batch(rows.repartitionByRange("bucket", "offset"), archive, batch_id, partition_by=("bucket",))

    return start(messages, checkpoint, trigger=trigger,
                 batch_writer=fan_out(archived, batch_writer(quarantine, lambda batch: decode_news(batch).quarantine)))


def clickstream_hourly_archive(spark: SparkSession, data_dir: str, zone: str = ARCHIVE_ZONE) -> DataFrame:
    """Every decodable clickstream message, archived by its arrival hour on the clock of ``zone``."""
    run = fresh_dir(spark, "clickstream-archive")
    start_hourly_archive(spark, table_path(data_dir, "news_messages"), f"{run}/events", f"{run}/quarantine", f"{run}/checkpoint",
                         zone).awaitTermination()
    return read_batches(spark, f"{run}/events", ARCHIVED_EVENTS).select("bucket", "offset", *EVENT_COLUMNS)


def start_event_stats(spark: SparkSession, source: str, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-event statistics current; each batch logs the events it changed."""
    stats = event_stats(decoded_events(stream_table(spark, source, NEWS_MESSAGES)))
    return start(stats, checkpoint, mode="update", batch_writer=batch_writer(out), trigger=trigger)


def clickstream_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-event statistics after replaying the clickstream as a stream."""
    run = fresh_dir(spark, "clickstream-stats")
    start_event_stats(spark, table_path(data_dir, "news_messages"), f"{run}/updates",
                      f"{run}/checkpoint").awaitTermination()
    return latest_per_key(read_batches(spark, f"{run}/updates"), ["event"])


def news_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clickstream message landed once, unchanged."""
    run = fresh_dir(spark, "news-raw-landing")
    src = stream_table(spark, table_path(data_dir, "news_messages"), NEWS_MESSAGES)
    start_raw_landing(spark, src, MESSAGE_KEY, f"{run}/landed", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(NEWS_MESSAGES).parquet(f"{run}/landed")


# ---------------------------------------------------------------- result statements
# DuckDB statements over the table ``news_messages`` stating what the jobs return.

_EVENTS_SQL = """
WITH m AS (SELECT DISTINCT "offset", ingest_ts, value FROM news_messages),
     o AS (SELECT * FROM m WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
     c AS (SELECT "offset", ingest_ts,
                  CASE json_type(value, '$.content')
                       WHEN 'OBJECT' THEN CAST(json_extract(value, '$.content') AS VARCHAR)
                       WHEN 'VARCHAR' THEN json_extract_string(value, '$.content') END AS content
           FROM o),
     c2 AS (SELECT * FROM c WHERE content IS NOT NULL AND json_valid(content) AND json_type(content) = 'OBJECT'
                            AND coalesce(json_type(content, '$.event'), 'NULL') <> 'NULL'),
     p AS (SELECT "offset", ingest_ts, json_extract_string(content, '$.event') AS event,
                  json_extract_string(content, '$.time') AS t,
                  CASE json_type(content, '$.properties')
                       WHEN 'OBJECT' THEN CAST(json_extract(content, '$.properties') AS VARCHAR)
                       WHEN 'VARCHAR' THEN json_extract_string(content, '$.properties') END AS props
           FROM c2),
     e AS (SELECT "offset", ingest_ts, json_extract_string(props, '$.userId') AS userid, event,
                  coalesce(CAST(t AS BIGINT), 1) AS epoch_ms
           FROM p WHERE props IS NOT NULL AND json_valid(props) AND json_type(props) = 'OBJECT'
                    AND (t IS NULL OR regexp_matches(t, '^-?[0-9]+$')))
"""

PARSE_NEWS_EVENTS_SQL = _EVENTS_SQL + """
SELECT "offset", userid, event, epoch_ms FROM e
"""

CLICKSTREAM_USER_SESSIONS_SQL = _EVENTS_SQL + """,
     k AS (SELECT userid, epoch_ms, "offset" FROM e WHERE userid <> 'null' AND epoch_ms <> 1),
     g AS (SELECT *, coalesce(epoch_ms - lag(epoch_ms) OVER (PARTITION BY userid ORDER BY epoch_ms, "offset") > 1800000, true) AS opens
           FROM k),
     s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY userid ORDER BY epoch_ms, "offset") AS session FROM g)
SELECT userid, min(epoch_ms) AS start_ms, max(epoch_ms) AS end_ms, count(*) AS event_count FROM s GROUP BY userid, session
"""

CLICKSTREAM_HOURLY_ARCHIVE_SQL = _EVENTS_SQL + """
SELECT strftime(ingest_ts::TIMESTAMP + INTERVAL 5 HOUR, '%Y-%m-%d--%H') AS bucket, "offset", userid, event, epoch_ms FROM e
"""

EVENT_USER_COUNT_NON_NULL_SQL = _EVENTS_SQL + """
SELECT event, count(userid) AS user_count FROM e GROUP BY event
"""

CLICKSTREAM_EVENT_STATS_SQL = _EVENTS_SQL + """
SELECT event, max(userid) AS max_userid, count(*) AS event_count
FROM e WHERE userid IS NOT NULL AND userid <> 'null' GROUP BY event
"""

CLICKSTREAM_CLEAN_EXPORT_SQL = _EVENTS_SQL + """
SELECT userid, event, epoch_ms FROM e
WHERE userid IS NOT NULL AND userid <> 'null' AND epoch_ms <> 1 AND event = 'AppClick'
"""

_CHANGES_SQL = _EVENTS_SQL + """,
     k AS (SELECT "offset" AS seq, ingest_ts, event, userid,
                  max(userid) OVER (PARTITION BY event ORDER BY "offset") AS mx,
                  count(*) OVER (PARTITION BY event ORDER BY "offset") AS n,
                  max(userid) OVER (PARTITION BY event ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx_before
           FROM e WHERE userid IS NOT NULL AND userid <> 'null'),
     ch AS (SELECT seq, ingest_ts, true AS is_add, event, mx AS max_userid, n AS event_count FROM k
            UNION ALL
            SELECT seq, ingest_ts, false, event, mx_before, n - 1 FROM k WHERE n > 1)
"""

CLICKSTREAM_STATS_CHANGELOG_SQL = _CHANGES_SQL + """
SELECT seq, is_add, event, max_userid, event_count FROM ch
"""

CLICKSTREAM_STATS_HOURLY_FILES_SQL = _CHANGES_SQL + """
SELECT strftime(ingest_ts, '%Y-%m-%d--%H') AS bucket,
       coalesce(max_userid, 'null') || ',' || coalesce(event, 'null') || ',' || event_count AS line,
       seq, is_add
FROM ch
"""

NEWS_EVENT_TUMBLING_TIME_SUMS_SQL = _EVENTS_SQL + """
SELECT make_timestamp(CAST(floor(epoch_ms / 20000.0) AS BIGINT) * 20000000) AS window_start,
       make_timestamp(CAST(floor(epoch_ms / 20000.0) AS BIGINT) * 20000000 + 20000000) AS window_end,
       event, count(*) AS event_count, CAST(sum(epoch_ms) AS BIGINT) AS time_sum
FROM e WHERE userid IS NOT NULL AND epoch_ms <> 1 GROUP BY ALL
"""

NEWS_RAW_LANDING_SQL = """
SELECT DISTINCT "offset", ingest_ts::TIMESTAMP AS ingest_ts, value FROM news_messages
"""
