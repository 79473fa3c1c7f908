"""Relational tables over JDBC.

Addresses and credentials are always parameters. Spark commits each partition
in a transaction of its own, so a failed or repeated write can leave rows behind
or bring them twice. ``load_once`` therefore writes a micro-batch into a staging
table first and moves it into its target in one transaction.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.coerce import check_supported
from tidewater.sinks.batches import run_through


def target_schema(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> StructType:
    """Column names and types of a database table, read without fetching rows."""
    probe = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) target_columns", properties=properties)
    schema = probe.schema
    check_supported(schema)
    return schema


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 50_000) -> None:
    """Append all rows of ``df`` to ``table``, sent in batches of ``batch_size`` rows."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties)


def move_statements(table: str, columns: Sequence[str], key: Sequence[str], attempt: str, batch_id: int) -> list[str]:
    """Statements of the transaction that moves the rows staged by ``attempt`` and notes that the batch is loaded.

    A partition that was sent twice has staged its rows twice; ``key`` tells such copies from rows that are equal.
    """
    staged = ", ".join(dict.fromkeys([*key, *columns]))
    names = ", ".join(columns)
    return [f"INSERT INTO {table}_loads (batch_id) VALUES ({batch_id})",
            f"INSERT INTO {table} ({names}) SELECT {names} FROM "
            f"(SELECT DISTINCT {staged} FROM {table}_staged WHERE load_attempt = '{attempt}') moved",
            f"DELETE FROM {table}_staged WHERE load_attempt = '{attempt}'"]


def load_once(df: DataFrame, columns: Sequence[str], key: Sequence[str], url: str, table: str, properties: dict[str, str],
              connect: Callable[[], Any], batch_id: int, batch_size: int = 50_000) -> None:
    """Append the ``columns`` of one micro-batch to ``table`` once, however often the batch is replayed.

    All executors write side by side into ``<table>_staged``, which Spark creates
    if it is missing. ``connect`` opens a DB-API connection to the same database,
    with transactions, for the few statements that move the rows. The table
    ``<table>_loads (batch_id BIGINT PRIMARY KEY)`` must exist; one stream may load
    a table. ``key`` names columns of ``df`` that no two of its rows share.
    """
    with closing(connect()) as connection:
        cursor = connection.cursor()
        cursor.execute(f"SELECT COUNT(*) FROM {table}_loads WHERE batch_id = {batch_id}")
        loaded = cursor.fetchone()[0]
    if loaded:
        run_through(df)
        return
    attempt = uuid.uuid4().hex
    append_table(df.select(*dict.fromkeys([*key, *columns]), F.lit(attempt).alias("load_attempt")),
                 url, f"{table}_staged", properties, batch_size)
    # A new connection, since staging may outlast an idle one.
    with closing(connect()) as connection:
        cursor = connection.cursor()
        try:
            for statement in move_statements(table, columns, key, attempt, batch_id):
                cursor.execute(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
