"""Delimited text, plain text lines and hour-bucketed Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.time import hour_bucket
from tidewater.sinks.batches import read_batches, write_batch

# CSV options that keep every field as it is: no trimming, quoting only where
# needed, NULL as an empty field and '' as a quoted empty field.
_CSV_OPTIONS = {"header": "false", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "escape": '"'}
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "quoteAll": "false", "nullValue": "", "emptyValue": '""'}
# On reading, an unquoted empty field is reported as this marker and then read
# as NULL, while a quoted empty field stays ''.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Headerless delimited files, quoted where a field needs it, spaces kept."""
    df.write.mode(mode).options(**_CSV_WRITE_OPTIONS).option("sep", sep).csv(path)


def read_delimited(spark: SparkSession, path: str, schema, sep: str = ",") -> DataFrame:
    """Read files written by ``write_delimited`` back with ``schema``."""
    return (spark.read.schema(schema).options(**_CSV_READ_OPTIONS).option("sep", sep)
            .option("mode", "FAILFAST").csv(path))


def delimited_batch_writer(root: str, sep: str = ",") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch once as delimited files."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id, "csv", options={**_CSV_WRITE_OPTIONS, "sep": sep})
    return write


def read_delimited_batches(spark: SparkSession, root: str, schema, sep: str = ",") -> DataFrame:
    """The committed batches written by ``delimited_batch_writer``."""
    if isinstance(schema, str):
        schema = _ddl(spark, schema)
    return read_batches(spark, root, schema, "csv", {**_CSV_READ_OPTIONS, "sep": sep, "mode": "FAILFAST"})


def _ddl(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "errorifexists") -> None:
    """One text line per row."""
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def tuple_line(*cols: str) -> Column:
    """Render fields as '(a,b)', the way a tuple prints."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null"))
                                                    for c in cols]), F.lit(")"))


def write_bucketed_parquet(df: DataFrame, path: str, time_col: str, zone: str = "UTC", mode: str = "append") -> None:
    """Parquet in one folder per hour on the clock of ``zone``."""
    df.withColumn("bucket", hour_bucket(time_col, zone)).write.mode(mode).partitionBy("bucket").parquet(path)
