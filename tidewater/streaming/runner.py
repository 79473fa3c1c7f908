"""Starting, finishing and draining streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, checkpoint: str, *, mode: str = "append",
          batch_writer: Callable[[DataFrame, int], None] | None = None,
          sink_format: str | None = None, path: str | None = None,
          trigger: dict | None = None, options: dict[str, str] | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with its progress saved in ``checkpoint``.

    ``trigger`` is a ``DataStreamWriter.trigger`` keyword set, such as
    ``{"processingTime": "1 second"}`` for a live job or
    ``{"availableNow": True}`` to process what has landed and stop. Restarting
    with the same checkpoint resumes after the last committed batch.
    """
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if batch_writer is not None:
        w = w.foreachBatch(batch_writer)
    else:
        w = w.format(sink_format or "parquet")
        if path:
            w = w.option("path", path)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def open_window_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows a stateful aggregation still holds, flattened to key and value columns.

    In append mode these are exactly the windows not emitted yet. Used when a
    bounded input has ended, since a watermark never passes the last windows
    of an input that stops.
    """
    state = spark.read.format("statestore").load(checkpoint)
    key_fields = state.schema["key"].dataType.fieldNames()
    value_fields = state.schema["value"].dataType.fieldNames()
    return state.select(*[state["key"][f].alias(f) for f in key_fields],
                        *[state["value"][f].alias(f) for f in value_fields])
