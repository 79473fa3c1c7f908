"""Keyed tables maintained by DataFrame merges.

A keyed table is a DataFrame with one row per key. Changes carry an order
column (``seq``) that says which change is later. Each merge is a pure
transform, so applying the same changes again gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """The lowest-``order`` row of each key (``min`` of a struct led by the order).

    This aggregates partially before the shuffle, so a hot key costs one row
    per map task.
    """
    keys = list(keys)
    first = F.min(F.struct(F.col(order), *[F.col(v) for v in values])).alias("_first")
    return rows.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """The highest-``order`` row of each key, with ``order`` kept."""
    keys = list(keys)
    last = F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("_last")
    return rows.groupBy(*keys).agg(last).select(
        *keys, F.col(f"_last.{order}").alias(order), *[F.col(f"_last.{v}").alias(v) for v in values])


def keyed_insert(target: DataFrame, changes: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Insert whole rows; an insert whose key already exists is rejected.

    The first change of a new key wins; later changes of that key, and changes
    of keys already in ``target``, leave the table as it is.
    """
    keys = list(keys)
    values = [c for c in target.columns if c not in keys]
    firsts = first_per_key(changes, keys, order, values)
    new = firsts.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def partial_upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Insert or update, field by field: a NULL field in a change is "not supplied".

    For each key and column, the value of its highest-``order`` change with
    that field non-NULL replaces the stored value; otherwise the stored value
    stays (NULL for a new key).
    """
    keys = list(keys)
    values = [c for c in target.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(*[
        F.max(F.when(F.col(v).isNotNull(), F.struct(F.col(order).alias("o"), F.col(v).alias("v")))).alias(v)
        for v in values])
    t, c = target.alias("t"), latest.alias("c")
    on = [F.col(f"t.{k}") == F.col(f"c.{k}") for k in keys]
    cond = on[0]
    for extra in on[1:]:
        cond = cond & extra
    merged = t.join(c, cond, "full_outer").select(
        *[F.coalesce(F.col(f"t.{k}"), F.col(f"c.{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(f"c.{v}.v"), F.col(f"t.{v}")).alias(v) for v in values])
    return merged.select(*target.columns)
