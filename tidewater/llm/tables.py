"""Intermediate tables and total orders shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Later jobs then start from files that every executor can reach, so a lost
    executor costs its own tasks only.
    """
    path = f"{fresh_dir(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of documents in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def in_total_order(df: DataFrame, order: list[str], size: str | None = None) -> DataFrame:
    """Number the rows of a narrow table in the order of ``order``.

    Adds ``row_index`` (from 0, without gaps) and, with ``size``, ``size_before``
    (sum of that column over all earlier rows). The rows are dealt into ranges;
    each range is numbered by itself and shifted by the totals of the ranges
    before it, so no task sees more than one range. Rows equal in ``order`` take
    any order among themselves.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("range_id", F.spark_partition_id()), "ranges")
    amount = F.col(size) if size else F.lit(0)
    totals = ranges.groupBy("range_id").agg(F.count("*").alias("n"), F.sum(amount).alias("total"))
    # One row per range: a list as long as the number of partitions.
    earlier = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("range_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                           F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("total_before"))
    inside = Window.partitionBy("range_id").orderBy(*order)
    numbered = ranges.select("*", F.row_number().over(inside).alias("position"),
                             F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("running"))
    out = numbered.join(shifts, "range_id").withColumn(
        "row_index", F.col("rows_before") + F.col("position") - 1)
    if size:
        out = out.withColumn("size_before", F.col("total_before") + F.col("running") - F.col(size))
    return out.drop("range_id", "position", "running", "rows_before", "total_before")


def has_row_keys(df: DataFrame, id_col: str) -> bool:
    """Whether ``id_col`` tells all rows apart: no id is null or repeated."""
    return df.groupBy(id_col).agg(F.count("*").alias("n")).where((F.col("n") > 1) | F.col(id_col).isNull()).isEmpty()


def with_row_keys(df: DataFrame, id_col: str, key: str) -> DataFrame:
    """Add ``key``, a number of each row's own in the order of ``id_col``.

    Null ids come first. Rows that share an id follow each other in the order they are read.
    """
    rows = stored(df.withColumn("read_row", F.monotonically_increasing_id()), "rows-read")
    order = in_total_order(rows.select(id_col, "read_row"), [id_col, "read_row"]).select(
        "read_row", F.col("row_index").cast("long").alias(key))
    return stored(rows.join(order, "read_row").drop("read_row"), "rows-with-keys")
