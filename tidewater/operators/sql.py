"""SQL over DataFrames, for jobs whose logic reads best as a statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, statement: str, **frames: DataFrame) -> DataFrame:
    """Run ``statement`` with each ``{name}`` bound to the DataFrame passed as ``name``.

    Works for batch and streaming DataFrames alike, and the result continues
    as an ordinary DataFrame. No view is registered in the session catalog, so
    concurrent jobs cannot see each other's names.
    """
    return spark.sql(statement, **frames)
