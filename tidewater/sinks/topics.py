"""Publishing to Kafka topics.

Messages are published unkeyed, as ``value`` strings. Delivery is at least
once: a replayed micro-batch publishes its messages again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

# Producer tuning of the relay job: leader-only acknowledgement, 160 KiB
# batches, 10 ms linger, a 32 MiB buffer and a 14,805,500-byte request limit.
PRODUCER_SETTINGS = {
    "kafka.acks": "1",
    "kafka.batch.size": "163840",
    "kafka.linger.ms": "10",
    "kafka.buffer.memory": str(32 * 1024 * 1024),
    "kafka.max.request.size": "14805500",
}


def topic_writer_options(servers: str, topic: str, settings: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka writer for one topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, **(settings or {})}


def write_topic(df: DataFrame, servers: str, topic: str, settings: dict[str, str] | None = None) -> None:
    """Publish the ``value`` column of a batch DataFrame, unkeyed."""
    (df.selectExpr("CAST(value AS STRING) AS value").write.format("kafka")
     .options(**topic_writer_options(servers, topic, settings)).save())


def topic_batch_writer(servers: str, topic: str, settings: dict[str, str] | None = None
                       ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing each batch's ``value`` column."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_topic(batch, servers, topic, settings)
    return write
