"""Keyed tables published as complete versions, one per micro-batch.

Plain files have no ``MERGE``, so each micro-batch writes what it changes into a
fresh folder ``<root>/version=<batch id>/attempt=<id>`` and then records which
folders make up the table in ``<root>/_commits``. Readers take the newest
recorded version and never see a partial one. A replayed batch that was
recorded is skipped; one that failed before writes a new attempt folder, so no
file a reader may be scanning is ever rewritten or removed.

A table with ``keys`` is split into parts by their hash. A batch rewrites only
the parts that its keys fall into, and the other parts stay where they are.

Records are kept in spans of versions, so a stream that looks for its last
version lists a bounded number of folders, however long it has run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.batches import run_through

# Versions whose records share a folder.
SPAN = 64
_RECORD = "path string, part int"


def _records(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _record_folder(root: str, version: int) -> str:
    return f"{root}/_commits/span={version // SPAN}/version={version}"


def _is_committed(spark: SparkSession, root: str, version: int) -> bool:
    record = _records(spark, _record_folder(root, version), _RECORD)
    return record is not None and not record.isEmpty()


def latest_commit(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, dict[int, str]] | None:
    """The newest recorded version and the folder of each of its parts, optionally older than ``before``."""
    folders = [f"{root}/_commits"] if before is None else [
        f"{root}/_commits/span={span}" for span in range((before - 1) // SPAN, -1, -1)]
    for folder in folders:
        records = _records(spark, folder, f"{_RECORD}, version long")
        if records is None:
            continue
        if before is not None:
            records = records.where(F.col("version") < before)
        last = records.groupBy("version").agg(F.collect_list(F.struct("part", "path")).alias("parts")) \
            .orderBy(F.desc("version")).first()
        if last is not None:
            return last.version, {p.part: p.path for p in last.parts}
    return None


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest recorded version, optionally only those older than ``before``."""
    commit = latest_commit(spark, root, before)
    return None if commit is None else commit[0]


def read_snapshot(spark: SparkSession, root: str, initial: DataFrame | None = None,
                  before: int | None = None) -> DataFrame | None:
    """The newest complete version, or ``initial`` when none is recorded yet."""
    commit = latest_commit(spark, root, before)
    if commit is None:
        return initial
    return spark.read.parquet(*commit[1].values())


def snapshot_writer(root: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                    initial: Callable[[], DataFrame | None] = lambda: None,
                    keys: Sequence[str] = (), parts: int = 1) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing ``merge(previous, batch)`` per non-empty batch.

    With ``keys``, the table is kept in ``parts`` by their hash, and ``merge``
    gets the rows of those parts that the batch has keys in. It must leave other
    keys as they are and remove none.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # An empty batch changes nothing; readers keep the previous version.
        if batch.isEmpty():
            return
        if _is_committed(spark, root, batch_id):
            run_through(batch)
            return
        commit = latest_commit(spark, root, before=batch_id)
        folders = {} if commit is None else commit[1]
        folder = f"{root}/version={batch_id}/attempt={uuid.uuid4().hex}"
        if keys:
            part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
            touched = {r.part for r in batch.select(part.alias("part")).distinct().collect()}
            previous = initial() if commit is None else _rows_of(spark, folders, touched)
            merge(previous, batch).withColumn("_part", part).repartition("_part").write.partitionBy("_part").parquet(folder)
            written = spark.read.parquet(folder).select(F.col("_part").cast("int")).distinct().collect()
            folders = folders | {r[0]: f"{folder}/_part={r[0]}" for r in written}
        else:
            previous = initial() if commit is None else spark.read.parquet(*folders.values())
            merge(previous, batch).write.mode("errorifexists").parquet(folder)
            folders = {0: folder}
        (spark.createDataFrame([(path, n) for n, path in folders.items()], _RECORD).coalesce(1)
         .write.mode("append").parquet(_record_folder(root, batch_id)))
    return write


def _rows_of(spark: SparkSession, folders: dict[int, str], touched: set[int]) -> DataFrame:
    """Rows of the parts in ``touched``; those without any rows so far have no folder."""
    held = [folders[n] for n in sorted(touched) if n in folders]
    return spark.read.parquet(*held) if held else spark.read.parquet(next(iter(folders.values()))).where(F.lit(False))
