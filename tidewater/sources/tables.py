"""Parquet tables, read in batch or replayed as a stream of landed files."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one table. With a schema, columns are cast to it by name."""
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a folder of landed files as a stream with a fixed schema.

    Each newly landed file is picked up once; progress lives in the checkpoint
    of the query that consumes this stream. ``path`` may also name a single
    file, which is then watched inside its folder.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = _split_file(spark, path)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.load(folder)


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file name) when ``path`` is an existing file, else (path, None).

    On other file systems than the local one only Spark's readers can tell: a
    file is listed under the very name that was asked for.
    """
    local = path.removeprefix("file:")
    is_file = os.path.isfile(local)
    if "://" in local:
        try:
            listed = spark.read.format("binaryFile").load(path).select("path").first()
        except AnalysisException:
            return path, None
        is_file = listed is not None and os.path.basename(listed.path) == os.path.basename(path)
    return (os.path.dirname(path.rstrip("/")), os.path.basename(path)) if is_file else (path, None)
