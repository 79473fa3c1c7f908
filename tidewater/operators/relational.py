"""Filters, joins and aggregates of the batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# How long a stream remembers a message; a copy that arrives later counts again.
REDELIVERY_HORIZON = "7 days"


def drop_redelivered(messages: DataFrame, key: list[str], horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """Each message of a stream once, by ``key``, in whatever order partitions catch up.

    The horizon runs on the clock of this job, not on the messages' own times,
    so a message that comes far behind the newest one is still kept.
    """
    return (messages.withColumn("_seen_at", F.current_timestamp()).withWatermark("_seen_at", horizon)
            .dropDuplicatesWithinWatermark(key).drop("_seen_at"))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def drop_copies(df: DataFrame) -> DataFrame:
    """Drop redelivered copies of whole rows.

    For inputs whose rows with equal message keys are whole-row copies, this
    keeps one row per key. Grouping on all columns plans as a hash aggregate
    that removes copies before the shuffle; apply it after projecting to the
    columns needed, so only narrow rows are shuffled.
    """
    return df.distinct()


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left outer equi-join: every left row, once per matching right row, or once
    with NULL right columns when none matches.

    Written as an inner join plus the left rows without a match, so that
    adaptive skew handling can split a key holding a large share of either
    side (a left outer join only lets it split the left side). The anti join
    needs only the distinct right keys. NULL keys never match.
    """
    on = list(on)
    right_only = [c for c in right.columns if c not in on]
    matched = left.join(right, on, "inner")
    keys = right.select(*on).dropna().distinct()
    alone = left.join(keys, on, "left_anti").select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_only])
    return matched.select(*on, *[c for c in left.columns if c not in on], *right_only).unionByName(
        alone.select(*on, *[c for c in left.columns if c not in on], *right_only))


def count_by(df: DataFrame, keys: Sequence[str | Column], out: str = "count") -> DataFrame:
    """Rows per key, as a 64-bit count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def integer_avg(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Average that stays a 32-bit integer, truncated toward zero.

    NULL values are ignored and a key with only NULLs gets NULL. The sum is
    taken as a 38-digit decimal, so it cannot overflow.
    """
    v = f"`{value}`"
    avg = F.expr(f"CASE WHEN count({v}) > 0 THEN "
                 f"CAST(sum(CAST({v} AS DECIMAL(38,0))) div count({v}) AS INT) END")
    return df.groupBy(*keys).agg(avg.alias(out or value))


def max_and_count(df: DataFrame, keys: Sequence[str], column: str,
                  max_col: str = "max_value", count_col: str = "row_count") -> DataFrame:
    """Greatest value (as text, by code point) and number of non-NULL values."""
    return df.groupBy(*keys).agg(F.max(column).alias(max_col), F.count(column).alias(count_col))


def count_non_null(df: DataFrame, keys: Sequence[str], column: str, out: str) -> DataFrame:
    """Non-NULL values of ``column`` per key; groups of only NULLs give 0."""
    return df.groupBy(*keys).agg(F.count(column).alias(out))


def split_on_error(df: DataFrame, decoded: str, keep: Sequence[str], fields: Sequence[str],
                   raw: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows on ``<decoded>.error``.

    Returns the rows without an error, as ``keep`` plus the decoded ``fields``,
    and the quarantine, as ``raw`` plus ``reason``. Each side is produced by
    inlining a zero-or-one element array instead of a filter: a filter would be
    pushed below the decoding projection with the decoder copied into it, and
    every message would be decoded twice.
    """
    err = F.col(f"{decoded}.error")
    ok = F.struct(*[F.col(c) for c in keep], *[F.col(f"{decoded}.{f}").alias(f) for f in fields])
    bad = F.struct(*[F.col(c) for c in raw], err.alias("reason"))
    rows = df.select(F.inline(F.when(err.isNull(), F.array(ok))))
    quarantine = df.select(F.inline(F.when(err.isNotNull(), F.array(bad))))
    return rows, quarantine
