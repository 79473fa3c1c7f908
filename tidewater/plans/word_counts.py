"""Word counts over lines of text: batch, running, windowed and per record.

Two tokenizers are used. Word tokens lower-case the line and split it at runs
of characters other than ASCII letters, digits and underscore. Space tokens
split the line at each single space, keeping case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.tokenize import space_tokens, word_tokens
from tidewater.operators.relational import count_by
from tidewater.operators.sequence import CHUNK_ROWS, count_window_continue, count_window_sum, running_count
from tidewater.operators.windows import flatten_window
from tidewater.schemas import TEXT_LINES
from tidewater.session import fresh_dir
from tidewater.sinks.batches import batch_writer, fan_out, latest_per_key, read_batches, write_batch
from tidewater.sinks.files import tuple_line, write_lines
from tidewater.sources.files import read_lines
from tidewater.sources.tables import read_table, stream_table, table_path
from tidewater.streaming.runner import start
from tidewater.streaming.snapshots import latest_version, read_snapshot, snapshot_writer

# How far the arrival clock may run behind the newest line before a window closes.
ARRIVAL_DISORDER = "1 second"
# Parts in which a stream keeps what it knows of each word.
STATE_PARTS = 32


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", TEXT_LINES)


def tokenize_words_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's lower-case word tokens, in order."""
    return read_text_lines(spark, data_dir).select("line_id", word_tokens("value").alias("tokens"))


def tokenize_spaces_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line split at single spaces, case and punctuation kept."""
    return read_text_lines(spark, data_dir).select("line_id", space_tokens("value").alias("tokens"))


def word_count(lines: DataFrame, tokens: Column) -> DataFrame:
    """Occurrences of each token; tokens are counted partially before the shuffle."""
    return count_by(lines.select(F.explode(tokens).alias("word")), ["word"])


def count_words_in_files(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Word-token counts of plain text files, also written as 'word count' lines."""
    counts = word_count(read_lines(spark, text_path), word_tokens("value"))
    write_lines(counts, F.concat_ws(" ", "word", F.col("count").cast("string")), out_path)
    return spark.read.text(out_path).select(
        F.split("value", " ").getItem(0).alias("word"), F.split("value", " ").getItem(1).cast("long").alias("count"))


def word_count_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated token, the empty token included."""
    return word_count(read_text_lines(spark, data_dir), space_tokens("value"))


def token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of space-separated tokens."""
    lines = read_text_lines(spark, data_dir)
    return lines.agg(F.coalesce(F.sum(F.size(space_tokens("value"))), F.lit(0)).cast("long").alias("tokens"))


def token_occurrences(lines: DataFrame) -> DataFrame:
    """Every word token with its line and 1-based position in the line."""
    return lines.select("line_id", F.posexplode(word_tokens("value")).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int"))


def word_running_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token occurrence, the running count of its word in line order."""
    occ = token_occurrences(read_text_lines(spark, data_dir))
    hist = running_count(occ, ["word"], ["line_id", "pos"], F.floor(F.col("line_id") / CHUNK_ROWS))
    return hist.select("line_id", "pos", "word", "running_count")


def count_window_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count window of five occurrences sliding by two, per word, each worth 1."""
    occ = token_occurrences(read_text_lines(spark, data_dir)).withColumn("one", F.lit(1))
    return count_window_sum(occ, "word", "one", ["line_id", "pos"], F.floor(F.col("line_id") / CHUNK_ROWS),
                            size=5, slide=2)


def arrival_window_counts(lines: DataFrame, tokens: Column, size: str) -> DataFrame:
    """Token counts per tumbling window of the arrival clock ``ingest_ts``."""
    words = lines.select("ingest_ts", F.explode(tokens).alias("word"))
    return words.groupBy(F.window("ingest_ts", size), "word").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- streams


def _open_windows(checkpoint: str) -> str:
    """Where a stream keeps the counts of windows still open, and up to when windows are closed."""
    return f"{checkpoint.rstrip('/')}/open-windows"


def start_arrival_window_counts(spark: SparkSession, source: str, tokenizer: str, size: str, out: str,
                                checkpoint: str, trigger: dict | None = None, allowance: str = ARRIVAL_DISORDER,
                                late_out: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count tokens of landing lines per arrival window, emitting each window once it closes.

    ``tokenizer`` is 'words' or 'spaces'. A window closes when a line has
    arrived that is newer than its end by ``allowance``. Lines of later
    micro-batches whose window is closed aren't counted; they are written whole
    to ``late_out`` (by default next to ``out``, with ``-late`` added).
    """
    late_out = late_out or f"{out.rstrip('/')}-late"
    state = _open_windows(checkpoint)
    tokens = word_tokens("value") if tokenizer == "words" else space_tokens("value")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            newest = batch.agg((F.max("ingest_ts") - F.lit(allowance).cast("interval")).alias("t")) \
                .select(F.unix_micros("t")).first()[0]
            if newest is None:
                return
            previous = read_snapshot(batch.sparkSession, state, before=batch_id)
            closed = None if previous is None else previous.agg(F.max("closed")).first()[0]
            now_closed = newest if closed is None else max(newest, closed)
            counts = arrival_window_counts(batch, tokens, size)
            if closed is not None:
                end = F.unix_micros(F.window("ingest_ts", size)["end"])
                placed = batch.withColumn("window_end", end)
                write_batch(placed.where(F.col("window_end") <= closed).drop("window_end"), late_out, batch_id)
                counts = counts.where(F.unix_micros("window.end") > closed).unionByName(
                    previous.where("window IS NOT NULL").drop("closed")).groupBy("window", "word").agg(F.sum("count").alias("count"))
            counts.persist()
            try:
                over = F.unix_micros("window.end") <= now_closed
                write_batch(flatten_window(counts.where(over)), out, batch_id)
                # One row without a window keeps the time.
                clock = batch.sparkSession.range(1).select(F.lit(now_closed).cast("long").alias("closed"))
                still_open = counts.where(~over).unionByName(clock, allowMissingColumns=True)
                snapshot_writer(state, lambda prev, b: still_open)(batch, batch_id)
            finally:
                counts.unpersist()
        finally:
            batch.unpersist()

    return start(stream_table(spark, source, TEXT_LINES, max_files_per_trigger), checkpoint, batch_writer=write, trigger=trigger)


def drain_window_counts(spark: SparkSession, checkpoint: str, out: str) -> None:
    """Emit the windows still open when the input has ended."""
    state = _open_windows(checkpoint)
    remaining = read_snapshot(spark, state)
    if remaining is not None:
        write_batch(flatten_window(remaining.where("window IS NOT NULL").drop("closed")), out, latest_version(spark, state) + 1)


def _replay_windows(spark: SparkSession, data_dir: str, tokenizer: str, size: str, name: str) -> DataFrame:
    run = fresh_dir(spark, name)
    start_arrival_window_counts(spark, table_path(data_dir, "text_lines"), tokenizer, size, f"{run}/counts",
                                f"{run}/checkpoint").awaitTermination()
    drain_window_counts(spark, f"{run}/checkpoint", f"{run}/counts")
    return read_batches(spark, f"{run}/counts").drop("batch_id")


def arrival_window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-token counts per ten-second arrival window, each window emitted once."""
    return _replay_windows(spark, data_dir, "spaces", "10 seconds", "arrival-window-words")


def arrival_second_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-token counts per one-second arrival window, each window emitted once."""
    return _replay_windows(spark, data_dir, "words", "1 second", "arrival-second-words")


def start_streaming_word_count(spark: SparkSession, source: str, updates: str, lines_out: str,
                               checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running word totals over landing lines, each update written as a '(word,n)' line."""
    lines = stream_table(spark, source, TEXT_LINES)
    totals = word_count(lines, word_tokens("value")).withColumn("line", tuple_line("word", "count"))
    return start(totals, checkpoint, mode="update", trigger=trigger, batch_writer=fan_out(
        batch_writer(updates), batch_writer(lines_out, lambda b: b.select(F.col("line").alias("value")), "text")))


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running word totals and the text of each word's last update."""
    run = fresh_dir(spark, "streaming-word-count")
    start_streaming_word_count(spark, table_path(data_dir, "text_lines"), f"{run}/updates", f"{run}/lines",
                               f"{run}/checkpoint").awaitTermination()
    return latest_per_key(read_batches(spark, f"{run}/updates"), ["word"]).select("word", "count", "line")


def start_count_window_stream(spark: SparkSession, source: str, out: str, state: str, checkpoint: str,
                              size: int = 5, slide: int = 2, trigger: dict | None = None,
                              max_files_per_trigger: int | None = None, parts: int = STATE_PARTS) -> StreamingQuery:
    """Count windows of word occurrences over landing lines, continued batch by batch.

    Each micro-batch numbers its occurrences after those already seen, emits
    the windows that fire, and publishes the per-word state (occurrences seen
    and the last ``size - 1`` values) for the next batch. The state is kept in
    ``parts`` by a hash of the word, and a batch reads and rewrites only those
    that its words fall into. Lines must land in ``line_id`` order across
    micro-batches.
    """
    lines = stream_table(spark, source, TEXT_LINES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        def go_on(previous: DataFrame | None, occurrences: DataFrame) -> DataFrame:
            windows, seen = count_window_continue(occurrences, "word", "one", ["line_id", "pos"],
                                                  F.floor(F.col("line_id") / CHUNK_ROWS), previous, size, slide)
            write_batch(windows, out, batch_id)
            return seen

        occurrences = token_occurrences(batch).withColumn("one", F.lit(1)).persist()
        try:
            snapshot_writer(state, go_on, keys=["word"], parts=parts)(occurrences, batch_id)
        finally:
            occurrences.unpersist()

    return start(lines, checkpoint, batch_writer=write, trigger=trigger)


# ---------------------------------------------------------------- result statements
# DuckDB statements over the table ``text_lines`` stating what the jobs return.

_WORDS_SQL = """
WITH t AS (SELECT line_id, ingest_ts, list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]+'), lambda x: x <> '')
                  AS tokens FROM text_lines)
"""

_SPACES_SQL = """
WITH t AS (SELECT line_id, ingest_ts,
                  CASE WHEN value = '' THEN [''::VARCHAR]
                       WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
           FROM text_lines)
"""

TOKENIZE_WORDS_LINES_SQL = _WORDS_SQL + "SELECT line_id, tokens FROM t"
TOKENIZE_SPACES_LINES_SQL = _SPACES_SQL + "SELECT line_id, tokens FROM t"
BATCH_WORD_COUNT_SQL = _WORDS_SQL + "SELECT w AS word, count(*) AS count FROM t, unnest(tokens) u(w) GROUP BY w"
STREAMING_WORD_COUNT_SQL = _WORDS_SQL + """
SELECT w AS word, count(*) AS count, '(' || w || ',' || count(*) || ')' AS line FROM t, unnest(tokens) u(w) GROUP BY w
"""
WORD_COUNT_SPACES_SQL = _SPACES_SQL + "SELECT w AS word, count(*) AS count FROM t, unnest(tokens) u(w) GROUP BY w"
TOKEN_TOTAL_SQL = _SPACES_SQL + "SELECT CAST(sum(len(tokens)) AS BIGINT) AS tokens FROM t"
WORD_RUNNING_HISTORY_SQL = _WORDS_SQL + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, tokens[pos] AS word,
       count(*) OVER (PARTITION BY tokens[pos] ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS running_count
FROM t, generate_series(1, len(tokens)) g(pos)
"""
COUNT_WINDOW_WORD_SUM_SQL = _WORDS_SQL + """
SELECT word, occurrence, window_sum FROM (
  SELECT tokens[pos] AS word,
         count(*) OVER (PARTITION BY tokens[pos] ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS occurrence,
         count(*) OVER (PARTITION BY tokens[pos] ORDER BY line_id, pos ROWS 4 PRECEDING) AS window_sum
  FROM t, generate_series(1, len(tokens)) g(pos))
WHERE occurrence % 2 = 0
"""
ARRIVAL_WINDOW_WORD_COUNT_SQL = _SPACES_SQL + """
SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000.0) AS BIGINT) * 10000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000.0) AS BIGINT) * 10000000 + 10000000) AS window_end,
       w AS word, count(*) AS count
FROM t, unnest(tokens) u(w) GROUP BY ALL
"""
ARRIVAL_SECOND_WORD_COUNT_SQL = _WORDS_SQL + """
SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 1000000.0) AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(ingest_ts) / 1000000.0) AS BIGINT) * 1000000 + 1000000) AS window_end,
       w AS word, count(*) AS count
FROM t, unnest(tokens) u(w) GROUP BY ALL
"""
