"""Message topics.

On a cluster the exposure and clickstream topics are Kafka topics. Their
messages are read as ``value`` strings with Kafka's own ``partition`` and
``offset`` columns, the same layout as the landed topic tables, so every job
downstream of the reader works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Where a consumer starts when it has no saved progress.
STARTING_OFFSETS = ("earliest", "latest")


def topic_reader_options(servers: str, topic: str, start: str = "earliest",
                         extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka stream reader for one topic."""
    if start not in STARTING_OFFSETS:
        raise ValueError(f"start must be one of {STARTING_OFFSETS}, not {start!r}")
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": start, "failOnDataLoss": "true"}
    opts.update(extra or {})
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
               extra: dict[str, str] | None = None) -> DataFrame:
    """Stream of messages with ``partition``, ``offset``, ``ingest_ts`` and ``value`` text.

    Progress is kept in the consuming query's checkpoint, so a restarted job
    resumes after the last committed offset.
    """
    raw = spark.readStream.format("kafka").options(**topic_reader_options(servers, topic, start, extra)).load()
    return raw.select(F.col("partition").cast("int"), F.col("offset").cast("long"),
                      F.col("timestamp").alias("ingest_ts"), F.col("value").cast("string"))
