"""Exactly-once outputs for ``foreachBatch``, without deleting anything.

Each micro-batch appends its rows into its own attempt folder,
``<root>/[<partition columns>/]batch_id=<n>/attempt=<id>``, and then records
the attempt in ``<root>/_commits/batch_id=<n>``, so checking one batch is a
lookup of one folder however long the stream has run. Readers keep only
committed attempts, so a batch that failed half-way is invisible, and a
replayed batch that was already committed is skipped. Files are only ever
added: no writer removes or overwrites a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_ATTEMPT = StructType([StructField("attempt", StringType())])
_COMMITS = StructType([StructField("attempt", StringType()), StructField("batch_id", LongType())])


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """``(attempt, batch_id)`` of the committed batches under ``root``."""
    try:
        return spark.read.schema(_COMMITS).parquet(f"{root.rstrip('/')}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    try:
        marker = spark.read.schema(_ATTEMPT).parquet(f"{root.rstrip('/')}/_commits/batch_id={batch_id}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return not marker.isEmpty()


def run_through(df: DataFrame) -> None:
    """Compute a batch without writing it.

    A replayed batch whose output exists still has to be computed: state that
    the stream keeps would otherwise miss it, and Spark stops such a stream.
    """
    df.write.format("noop").mode("overwrite").save()


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                partition_by: Sequence[str] = (), options: dict[str, str] | None = None) -> None:
    """Write one micro-batch once: into a new attempt folder, then commit it.

    Partition columns come before ``batch_id`` in the folder layout, so for
    example hourly buckets stay top-level folders.
    """
    spark = df.sparkSession
    if is_committed(spark, root, batch_id):
        run_through(df)
        return
    attempt = "a" + uuid.uuid4().hex[:15]
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
     .write.mode("append").format(fmt).options(**(options or {}))
     .partitionBy(*partition_by, "batch_id", "attempt").save(root))
    (spark.createDataFrame([(attempt,)], _ATTEMPT)
     .write.mode("append").parquet(f"{root.rstrip('/')}/_commits/batch_id={batch_id}"))


def batch_writer(root: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch)`` once under ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, root, batch_id, fmt)
    return write


def fan_out(*writers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One ``foreachBatch`` function feeding several outputs from one input.

    The batch is cached once for all outputs. Each output is exactly-once on
    its own; delivery is not atomic across outputs.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for w in writers:
                w(batch, batch_id)
        finally:
            batch.unpersist()
    return write


def read_batches(spark: SparkSession, root: str, schema: StructType | None = None, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """All committed micro-batch rows under ``root``, with their ``batch_id``.

    ``schema`` lists the data columns (required for CSV and text); with it, a
    stream that has committed nothing yet reads as an empty table.
    """
    commits = committed(spark, root)
    empty = None if schema is None else spark.createDataFrame(
        [], StructType(list(schema.fields) + [StructField("batch_id", LongType())]))
    if commits is None:
        if empty is None:
            raise FileNotFoundError(f"no committed batches under {root}")
        return empty
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    data = reader.load(root)
    if "attempt" not in data.columns:
        # Every committed batch was empty, so no data folder exists yet.
        if empty is None:
            raise FileNotFoundError(f"no rows under {root}; pass a schema to read it as empty")
        return empty
    kept = data.withColumn("batch_id", F.col("batch_id").cast("long")).join(
        commits.dropDuplicates(["batch_id", "attempt"]), ["batch_id", "attempt"], "left_semi")
    return kept.drop("attempt")


def latest_per_key(updates: DataFrame, keys: Sequence[str], order: str = "batch_id") -> DataFrame:
    """Fold an update log: the last written row of each key."""
    values = [c for c in updates.columns if c not in keys and c != order]
    last = F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("_last")
    return updates.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])
