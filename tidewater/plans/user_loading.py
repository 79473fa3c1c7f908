"""Loading user changes into the keyed user table.

Changes carry raw text cells; the target schema is ``userid string, name
string, age int``. Two conversion policies exist (see ``functions.coerce``),
and three ways of applying changes: keyed insert (first write wins), partial
upsert (supplied fields replace stored ones) and a streaming upsert that
publishes a complete snapshot per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.functions.coerce import conform, record_map
from tidewater.operators.keyed import keyed_insert, partial_upsert
from tidewater.operators.relational import drop_copies, drop_redelivered
from tidewater.operators.sequence import CHUNK_ROWS, running_count, value_history
from tidewater.schemas import USER_CHANGES, USER_INFO
from tidewater.sinks.batches import batch_writer, fan_out, write_batch
from tidewater.sinks.jdbc import load_once, target_schema
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table, stream_table, table_path
from tidewater.streaming.runner import start
from tidewater.streaming.snapshots import read_snapshot, snapshot_writer

KEY = ["userid"]
ORDER = "seq"
CELLS = ["userid", "name", "age"]
# Parts of the streamed user table. A batch rewrites those that its users fall into.
TABLE_PARTS = 32


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per change; redelivered copies are whole-row copies sharing a ``seq``."""
    return drop_copies(read_table(spark, data_dir, "user_changes", USER_CHANGES))


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info", USER_INFO)


def conformed(changes: DataFrame, target: StructType = USER_INFO, policy: str = "nullable") -> DataFrame:
    """``seq``, the target columns and ``bad_columns`` for each change."""
    cells = {c: F.col(c).cast("string") for c in CELLS if c in changes.columns}
    return changes.select(ORDER, *conform(cells, target, policy))


def user_change_records_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change as a name-to-text record with keys userid, name and age."""
    return read_changes(spark, data_dir).select(ORDER, record_map(CELLS).alias("record"))


def conform_changes_nullable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes fitted to the target schema; unconvertible cells are NULL and reported."""
    return conformed(read_changes(spark, data_dir))


def conform_changes_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes fitted to the target schema with 0 and 'null' for missing cells."""
    return conformed(read_changes(spark, data_dir), policy="defaults")


def coercion_report(conformed_rows: DataFrame, target: StructType = USER_INFO) -> DataFrame:
    """Per target column, the number of rows whose cell could not be converted.

    One aggregation pass; every target column appears, with 0 when clean.
    """
    names = target.fieldNames()
    totals = conformed_rows.agg(*[
        F.count_if(F.array_contains("bad_columns", n)).alias(f"c{i}") for i, n in enumerate(names)])
    pairs = ", ".join(f"'{n}', c{i}" for i, n in enumerate(names))
    return totals.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, bad_cells)")


def loader_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many changes had an unconvertible cell, per target column."""
    return coercion_report(conformed(read_changes(spark, data_dir)))


def insert_report(changes: DataFrame, users: DataFrame) -> DataFrame:
    """One row: inserts rejected because the key existed, in ``users`` or in an earlier change, and bad cells."""
    per_key = changes.groupBy(*KEY).agg(F.count("*").alias("n"), F.sum(F.size("bad_columns")).alias("bad"))
    inserted = F.when(F.col("stored").isNull(), 1).otherwise(0)
    return per_key.join(users.select(*KEY, F.lit(True).alias("stored")), KEY, "left").agg(
        F.coalesce(F.sum(F.col("n") - inserted), F.lit(0)).alias("rejected_inserts"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_cells"))


def apply_changes(users: DataFrame, changes: DataFrame, merge: Callable[..., DataFrame],
                  report: DataFrame, folder: str) -> DataFrame:
    """Merge conformed changes into ``users``; write ``report`` and the table under ``folder`` and return the table."""
    report.write.parquet(f"{folder}/report")
    merged = merge(users, changes.drop("bad_columns"), KEY, ORDER)
    merged.write.parquet(f"{folder}/users")
    return users.sparkSession.read.schema(merged.schema).parquet(f"{folder}/users")


def user_keyed_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table after inserting all changes, where an existing key rejects the insert.

    Rejected inserts and bad cells are written beside it.
    """
    users, changes = read_users(spark, data_dir), conformed(read_changes(spark, data_dir))
    return apply_changes(users, changes, keyed_insert, insert_report(changes, users), fresh_dir(spark, "user-inserts"))


def user_partial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table after partial upserts: supplied, convertible fields replace stored ones.

    The bad cells of each column are written beside it.
    """
    users, changes = read_users(spark, data_dir), conformed(read_changes(spark, data_dir))
    return apply_changes(users, changes, partial_upsert, coercion_report(changes), fresh_dir(spark, "user-upserts"))


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each user under partial upserts, with the changes that began and ended it.

    The stored row is a user's first version. A change begins another one only if
    name or age differ afterwards. The versions are written as a table of their own.
    """
    changes = conformed(read_changes(spark, data_dir)).select(ORDER, *CELLS)
    stored = read_users(spark, data_dir).select(F.lit(None).cast("long").alias(ORDER), *CELLS)
    chunk = F.floor(F.col(ORDER) / CHUNK_ROWS)
    versions = running_count(value_history(changes.unionByName(stored), "userid", ORDER, ["name", "age"], chunk),
                             KEY, [ORDER], chunk, "version")
    folder = fresh_dir(spark, "user-versions")
    versions.write.parquet(f"{folder}/versions")
    versions = spark.read.schema(versions.schema).parquet(f"{folder}/versions")
    # A version ends where the next one begins; numbers find it without sorting a busy user's history.
    following = versions.select("userid", (F.col("version") - 1).alias("version"), F.col(ORDER).alias("to_seq"))
    return versions.join(following, ["userid", "version"], "left").select(
        "userid", F.col("version").cast("int").alias("version"), "name", "age", F.col(ORDER).alias("from_seq"), "to_seq")


def user_jdbc_load_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a defaults-policy load appends, with the target's columns taken from the target.

    The target here is the user table; ``tidewater.sinks.jdbc.target_schema``
    discovers the same from a database before ``load_once`` writes.
    """
    target = read_users(spark, data_dir).schema
    rows = conformed(read_changes(spark, data_dir), target, "defaults")
    return rows.select(*target.fieldNames())


# ---------------------------------------------------------------- streaming upsert


def start_upsert_stream(spark: SparkSession, source: str, initial: DataFrame, snapshots: str,
                        checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, report: str | None = None,
                        parts: int = TABLE_PARTS) -> StreamingQuery:
    """Apply landing change files to the user table, publishing a snapshot per batch.

    Changes must land in ``seq`` order across micro-batches; within a batch
    the order comes from ``seq``. With ``report``, each batch's bad cells per
    column are written there.
    """
    changes = stream_table(spark, source, USER_CHANGES, max_files_per_trigger)

    def merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = conformed(batch).drop("bad_columns")
        return partial_upsert(previous, rows, KEY, ORDER)

    writers = [snapshot_writer(snapshots, merge, lambda: initial, KEY, parts)]
    if report:
        writers.append(batch_writer(report, lambda batch: coercion_report(conformed(drop_copies(batch)))))
    return start(changes, checkpoint, batch_writer=fan_out(*writers), trigger=trigger)


def user_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table's final snapshot after streaming all changes into it."""
    run = fresh_dir(spark, "user-upsert-stream")
    start_upsert_stream(spark, table_path(data_dir, "user_changes"), read_users(spark, data_dir),
                        f"{run}/snapshots", f"{run}/checkpoint").awaitTermination()
    return read_snapshot(spark, f"{run}/snapshots", read_users(spark, data_dir))


def start_keyed_insert_stream(spark: SparkSession, source: str, initial: DataFrame, snapshots: str, report: str,
                              checkpoint: str, trigger: dict | None = None,
                              max_files_per_trigger: int | None = None, parts: int = TABLE_PARTS) -> StreamingQuery:
    """Insert landing changes into the user table, first write wins, a snapshot per batch.

    Each batch also writes a one-row report under ``report``: inserts
    rejected because the key existed (in the table or earlier in the batch)
    and bad cells. The default trigger is every five seconds.
    """
    changes = stream_table(spark, source, USER_CHANGES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            rows = conformed(drop_copies(batch)).persist()

            def insert(previous: DataFrame, _: DataFrame) -> DataFrame:
                write_batch(insert_report(rows, previous), report, batch_id)
                return keyed_insert(previous, rows.drop("bad_columns"), KEY, ORDER)

            snapshot_writer(snapshots, insert, lambda: initial, KEY, parts)(batch, batch_id)
            rows.unpersist()
        finally:
            batch.unpersist()

    return start(changes, checkpoint, batch_writer=write, trigger=trigger or {"processingTime": "5 seconds"})


def start_jdbc_load(spark: SparkSession, source: str, url: str, table: str, properties: dict[str, str],
                    connect: Callable[[], Any], checkpoint: str, report: str, batch_size: int = 50_000,
                    trigger: dict | None = None) -> StreamingQuery:
    """Load landing changes into a database table whose columns are read from the database.

    Rows go out every three seconds by default, in JDBC batches of at most
    ``batch_size`` rows. Redelivered changes are dropped, and a replayed
    micro-batch is loaded once (see ``sinks.jdbc.load_once``).
    Cells are fitted with the defaults policy, and each batch's bad-cell counts
    per column are written under ``report``.
    """
    target = target_schema(spark, url, table, properties)
    changes = drop_redelivered(stream_table(spark, source, USER_CHANGES), [ORDER])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = conformed(batch, target, "defaults")
        rows.persist()
        try:
            write_batch(coercion_report(rows, target), report, batch_id)
            load_once(rows, target.fieldNames(), [ORDER], url, table, properties, connect, batch_id, batch_size)
        finally:
            rows.unpersist()

    return start(changes, checkpoint, batch_writer=write, trigger=trigger or {"processingTime": "3 seconds"})


# ---------------------------------------------------------------- result statements
# DuckDB statements over ``user_info`` and ``user_changes`` stating what the jobs return.

_CONFORMED_SQL = """
WITH c AS (SELECT DISTINCT seq, userid, name, age FROM user_changes),
     k AS (SELECT seq, userid, name, age AS age_text, trim(age, E' \\t\\n\\r\\x0B\\x0C') AS t,
                  CASE WHEN regexp_matches(trim(age, E' \\t\\n\\r\\x0B\\x0C'), '^[+-]?[0-9]+$')
                       THEN TRY_CAST(trim(age, E' \\t\\n\\r\\x0B\\x0C') AS INTEGER) END AS age_int
           FROM c)
"""

USER_CHANGE_RECORDS_MAP_SQL = """
SELECT DISTINCT seq, MAP {'userid': userid, 'name': name, 'age': age} AS record FROM user_changes
"""

CONFORM_CHANGES_NULLABLE_SQL = _CONFORMED_SQL + """
SELECT seq, userid, name, age_int AS age,
       CASE WHEN age_text IS NOT NULL AND age_int IS NULL THEN ['age'] ELSE []::VARCHAR[] END AS bad_columns
FROM k
"""

CONFORM_CHANGES_DEFAULTS_SQL = _CONFORMED_SQL + """
SELECT seq,
       CASE WHEN userid IS NULL OR userid IN ('', 'null') THEN 'null' ELSE userid END AS userid,
       CASE WHEN name IS NULL OR name IN ('', 'null') THEN 'null' ELSE name END AS name,
       CASE WHEN age_text IS NULL OR age_text IN ('', 'null') THEN 0 ELSE age_int END AS age,
       CASE WHEN age_text IS NOT NULL AND age_text NOT IN ('', 'null') AND age_int IS NULL
            THEN ['age'] ELSE []::VARCHAR[] END AS bad_columns
FROM k
"""

USER_JDBC_LOAD_DEFAULTS_SQL = _CONFORMED_SQL + """
SELECT CASE WHEN userid IS NULL OR userid IN ('', 'null') THEN 'null' ELSE userid END AS userid,
       CASE WHEN name IS NULL OR name IN ('', 'null') THEN 'null' ELSE name END AS name,
       CASE WHEN age_text IS NULL OR age_text IN ('', 'null') THEN 0 ELSE age_int END AS age
FROM k
"""

LOADER_COERCION_REPORT_SQL = _CONFORMED_SQL + """
SELECT column_name, bad_cells FROM (
  SELECT 'userid' AS column_name, CAST(0 AS BIGINT) AS bad_cells
  UNION ALL SELECT 'name', CAST(0 AS BIGINT)
  UNION ALL SELECT 'age', count(*) FILTER (WHERE age_text IS NOT NULL AND age_int IS NULL) FROM k)
"""

USER_KEYED_INSERT_SQL = _CONFORMED_SQL + """
SELECT userid, name, age FROM user_info
UNION ALL
SELECT userid, arg_min_null(name, seq), arg_min_null(age_int, seq) FROM k
WHERE userid NOT IN (SELECT userid FROM user_info) GROUP BY userid
"""

USER_VERSION_HISTORY_SQL = _CONFORMED_SQL + """,
     r AS (SELECT userid, NULL::BIGINT AS seq, name, age FROM user_info UNION ALL SELECT userid, seq, name, age_int FROM k),
     s AS (SELECT userid, seq, last_value(name IGNORE NULLS) OVER w AS name, last_value(age IGNORE NULLS) OVER w AS age,
                  row_number() OVER w AS n
           FROM r WINDOW w AS (PARTITION BY userid ORDER BY seq NULLS FIRST)),
     b AS (SELECT *, lag(name) OVER w AS old_name, lag(age) OVER w AS old_age
           FROM s WINDOW w AS (PARTITION BY userid ORDER BY seq NULLS FIRST)),
     v AS (SELECT * FROM b WHERE n = 1 OR name IS DISTINCT FROM old_name OR age IS DISTINCT FROM old_age)
SELECT userid, CAST(row_number() OVER w AS INTEGER) AS version, name, age, seq AS from_seq, lead(seq) OVER w AS to_seq
FROM v WINDOW w AS (PARTITION BY userid ORDER BY seq NULLS FIRST)
"""

USER_PARTIAL_UPSERT_SQL = _CONFORMED_SQL + """,
     latest AS (SELECT userid, arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name,
                       arg_max(age_int, seq) FILTER (WHERE age_int IS NOT NULL) AS age
                FROM k GROUP BY userid)
SELECT coalesce(u.userid, l.userid) AS userid, coalesce(l.name, u.name) AS name, coalesce(l.age, u.age) AS age
FROM user_info u FULL OUTER JOIN latest l ON u.userid = l.userid
"""
