"""Integer averages of word/count records, in batch and over a stream of text lines."""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.coerce import convert
from tidewater.operators.relational import integer_avg
from tidewater.operators.sql import sql_over
from tidewater.schemas import WORD_TALLIES
from tidewater.sinks.batches import batch_writer, latest_per_key, read_batches
from tidewater.sources.files import stream_lines
from tidewater.sources.tables import read_table
from tidewater.streaming.runner import start

Parsed = namedtuple("Parsed", ["rows", "quarantine"])


# Per word, the average of the non-NULL counts truncated toward zero as a
# 32-bit integer; the sum is a 38-digit decimal so it cannot overflow.
INTEGER_AVERAGE_STATEMENT = """
SELECT word,
       CASE WHEN count(`count`) > 0
            THEN CAST(sum(CAST(`count` AS DECIMAL(38,0))) div count(`count`) AS INT) END AS `count`
FROM {tallies}
GROUP BY word
"""


def tally_integer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the average count truncated toward zero, as a 32-bit integer."""
    tallies = read_table(spark, data_dir, "word_tallies", WORD_TALLIES)
    return sql_over(spark, INTEGER_AVERAGE_STATEMENT, tallies=tallies)


def parse_tally_lines(lines: DataFrame) -> Parsed:
    """Split 'word,count' lines at their last comma.

    An empty or non-integer count is NULL; a line without a comma goes to the
    quarantine.
    """
    has_comma = F.col("value").contains(",")
    word = F.regexp_extract("value", r"(?s)\A(.*),[^,]*\z", 1)
    count_text = F.regexp_extract("value", r",([^,]*)\z", 1)
    rows = lines.where(has_comma).select(word.alias("word"),
                                         convert(count_text, T.IntegerType()).alias("count"))
    quarantine = lines.where(~has_comma).select("value", F.lit("no comma").alias("reason"))
    return Parsed(rows, quarantine)


def start_tally_average_stream(spark: SparkSession, lines_path: str, out: str, quarantine: str,
                               checkpoint: str, trigger: dict | None = None
                               ) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep the per-word integer average current over landing 'word,count' lines.

    Two queries over the same landing folder, each with its own checkpoint:
    the running averages (an update log under ``out``) and the quarantine of
    lines without a comma.
    """
    averages = integer_avg(parse_tally_lines(stream_lines(spark, lines_path)).rows, ["word"], "count")
    bad = parse_tally_lines(stream_lines(spark, lines_path)).quarantine
    return (start(averages, f"{checkpoint}/averages", mode="update", batch_writer=batch_writer(out),
                  trigger=trigger),
            start(bad, f"{checkpoint}/quarantine", batch_writer=batch_writer(quarantine), trigger=trigger))


def tally_average_from_lines(spark: SparkSession, lines_path: str, run: str) -> DataFrame:
    """Replay 'word,count' text lines as a stream and return the final averages."""
    for q in start_tally_average_stream(spark, lines_path, f"{run}/averages", f"{run}/quarantine",
                                        f"{run}/checkpoint"):
        q.awaitTermination()
    return latest_per_key(read_batches(spark, f"{run}/averages"), ["word"])


TALLY_INTEGER_AVERAGE_SQL = """
SELECT word, CAST(sum(count) // count(count) AS INTEGER) AS count FROM word_tallies GROUP BY word
"""
