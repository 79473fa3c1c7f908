"""Timed words: socket-style lines '<epoch millis> <word>' counted by event time.

Lines arrive in ``line_id`` order. Event time may trail arrival; the jobs
either count every line however late, or apply a ten-second watermark.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import timed_line
from tidewater.functions.time import event_time
from tidewater.operators.relational import count_by
from tidewater.operators.sequence import CHUNK_ROWS, watermark_before
from tidewater.operators.windows import bucket_start, millis_to_timestamps
from tidewater.schemas import TIMED_LINES
from tidewater.session import fresh_dir
from tidewater.sinks.batches import batch_writer, latest_per_key, read_batches
from tidewater.sources.tables import read_table, stream_table, table_path
from tidewater.streaming.runner import start

WINDOW_MS = 20_000
# Disorder allowed before a window closes.
DELAY_MS = 10_000

Parsed = namedtuple("Parsed", ["rows", "quarantine"])


def read_timed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_lines", TIMED_LINES)


def parse(lines: DataFrame) -> Parsed:
    """Split lines into ``event_ms`` and ``word``; unparsable lines go to the quarantine."""
    d = lines.withColumn("_p", timed_line("value"))
    rows = d.where(F.col("_p.error").isNull()).select(
        *[c for c in lines.columns if c != "value"], "_p.event_ms", "_p.word")
    quarantine = d.where(F.col("_p.error").isNotNull()).select(
        "line_id", "value", F.col("_p.error").alias("reason"))
    return Parsed(rows, quarantine)


def parse_timed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsable timed line as ``line_id, event_ms, word``."""
    return parse(read_timed_lines(spark, data_dir)).rows.select("line_id", "event_ms", "word")


def timed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed lines that cannot be parsed, with the reason."""
    return parse(read_timed_lines(spark, data_dir)).quarantine


def tumbling_word_counts(words: DataFrame) -> DataFrame:
    """Lines per word in 20-second event-time windows."""
    counts = count_by(words, [bucket_start("event_ms", WINDOW_MS).alias("window_start"), "word"])
    return millis_to_timestamps(counts.select(
        "window_start", (F.col("window_start") + WINDOW_MS).alias("window_end"), "word", "count"))


def timed_word_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word and 20-second window, every parsed line counted however late."""
    return tumbling_word_counts(parse(read_timed_lines(spark, data_dir)).rows)


def mark_late(words: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Flag lines whose window had closed when they arrived.

    Before each line the watermark is the greatest event time of the earlier
    parsed lines minus the delay; a line is late when its window's end is at
    most the watermark plus 1 ms.
    """
    marked = watermark_before(words, ["line_id"], F.floor(F.col("line_id") / chunk_rows), "event_ms", DELAY_MS)
    window_end = bucket_start("event_ms", WINDOW_MS) + WINDOW_MS
    return marked.withColumn("late", F.coalesce(window_end <= F.col("watermark") + 1, F.lit(False)))


def timed_word_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-second word counts with a ten-second watermark; late lines are dropped."""
    marked = mark_late(parse(read_timed_lines(spark, data_dir)).rows)
    return tumbling_word_counts(marked.where(~F.col("late")))


def late_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side count of the lines dropped as late, and of the lines kept."""
    marked = mark_late(parse(read_timed_lines(spark, data_dir)).rows)
    return marked.agg(F.count_if(F.col("late")).alias("dropped"), F.count_if(~F.col("late")).alias("kept"))


def start_running_word_sum(spark: SparkSession, source: str, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Running line count per word over landing timed lines.

    Event time carries a ten-second watermark, but the count is not windowed,
    so late lines still count.
    """
    rows = parse(stream_table(spark, source, TIMED_LINES)).rows
    counts = (rows.withColumn("event_ts", event_time("event_ms", "ms"))
              .withWatermark("event_ts", f"{DELAY_MS // 1000} seconds")
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return start(counts, checkpoint, mode="update", batch_writer=batch_writer(out), trigger=trigger)


def timed_word_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running count per word after replaying the timed lines as a stream."""
    run = fresh_dir(spark, "timed-running-sum")
    start_running_word_sum(spark, table_path(data_dir, "timed_lines"), f"{run}/updates",
                           f"{run}/checkpoint").awaitTermination()
    return latest_per_key(read_batches(spark, f"{run}/updates"), ["word"])


# ---------------------------------------------------------------- result statements
# DuckDB statements over the table ``timed_lines`` stating what the jobs return.

_PARSED_SQL = """
WITH s AS (SELECT line_id, string_split(value, ' ') AS p FROM timed_lines),
     r AS (SELECT line_id, TRY_CAST(p[1] AS BIGINT) AS event_ms, p[2] AS word FROM s
           WHERE len(p) >= 2 AND regexp_matches(p[1], '^-?[0-9]+$') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL)
"""

PARSE_TIMED_LINES_SQL = _PARSED_SQL + "SELECT line_id, event_ms, word FROM r"

TIMED_WORD_RUNNING_SUM_SQL = _PARSED_SQL + "SELECT word, count(*) AS count FROM r GROUP BY word"

TIMED_WORD_TUMBLING_COUNTS_SQL = _PARSED_SQL + """
SELECT make_timestamp(CAST(floor(event_ms / 20000.0) AS BIGINT) * 20000000) AS window_start,
       make_timestamp(CAST(floor(event_ms / 20000.0) AS BIGINT) * 20000000 + 20000000) AS window_end,
       word, count(*) AS count
FROM r GROUP BY ALL
"""

TIMED_WORD_LATE_DROP_SQL = _PARSED_SQL + """,
     m AS (SELECT *, max(event_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - 10000 AS watermark FROM r)
SELECT make_timestamp(CAST(floor(event_ms / 20000.0) AS BIGINT) * 20000000) AS window_start,
       make_timestamp(CAST(floor(event_ms / 20000.0) AS BIGINT) * 20000000 + 20000000) AS window_end,
       word, count(*) AS count
FROM m WHERE watermark IS NULL OR CAST(floor(event_ms / 20000.0) AS BIGINT) * 20000 + 20000 > watermark + 1
GROUP BY ALL
"""
