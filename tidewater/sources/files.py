"""Plain text and headerless CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line of text, in a ``value`` column; only ``line_sep`` ends a line."""
    return spark.read.option("lineSep", line_sep).text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 line_sep: str = "\n") -> DataFrame:
    """Lines of text files as they land in ``path``."""
    reader = spark.readStream.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType,
                   streaming: bool = False, sep: str = ",") -> DataFrame:
    """Headerless positional CSV read into ``schema``, field by field in order.

    A line with the wrong number of fields, or a field that does not parse as
    its column type, fails the job with an error that names the file. An empty
    field reads as NULL; white space inside fields is kept.
    """
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(schema)
            .option("header", "false")
            .option("sep", sep)
            .option("mode", "FAILFAST")
            .option("enforceSchema", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
