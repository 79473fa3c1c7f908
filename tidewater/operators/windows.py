"""Event-time and arrival-time windows.

Times are epoch-aligned and windows half-open, ``[start, end)``; empty windows
produce no rows. Sliding windows are computed in two steps: rows are first
counted per key and slide-sized bucket, then the buckets' counts are summed up
in time order for the ``size / slide`` windows that cover each. The first step
aggregates partially before its shuffle, so a key holding a large share of the
rows does not overload one task: the second step sees one row per bucket of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_start(time: Column | str, width: int) -> Column:
    """Start of the epoch-aligned bucket of ``width`` time units holding ``time``."""
    t = F.col(time) if isinstance(time, str) else time
    return (t - F.pmod(t, F.lit(width))).cast("long")


def covering_windows(bucket: Column | str, size: int, slide: int) -> Column:
    """Array of the starts of all windows of ``size`` sliding by ``slide`` that
    contain the bucket starting at ``bucket`` (the bucket width is ``slide``)."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.sequence(b - F.lit(size - slide), b, F.lit(slide).cast("long"))


def window_sums(buckets: DataFrame, keys: Sequence[str], bucket: str, count: str, size: int, slide: int) -> DataFrame:
    """Add up counts per key and slide-sized bucket to ``window_start``, the keys and ``count`` of every window.

    A key's sum changes only at the first window that holds a bucket and at the
    first that no longer does. These two changes per bucket are summed in time
    order, and each sum is repeated for the windows up to the next change, so no
    task has to hold the windows of its keys to group them.
    """
    starts = covering_windows(bucket, size, slide)
    enters = F.struct(F.element_at(starts, 1).alias("window_start"), F.col(count).alias("_change"))
    leaves = F.struct((F.element_at(starts, -1) + slide).alias("window_start"), (-F.col(count)).alias("_change"))
    in_time = Window.partitionBy(*keys).orderBy("window_start")
    # The repartitioning sends each bucket once; its two changes are made behind it.
    sums = (buckets.repartition(*keys)
            .select(*keys, F.inline(F.array(enters, leaves)))
            .select(*keys, "window_start", F.lead("window_start").over(in_time).alias("_next"),
                    F.sum("_change").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(count)))
    # Of several changes at one moment the last has the whole sum. A bucket without a time enters and leaves before all others.
    return (sums.where((F.col(count) > 0) & (F.col("_next") > F.col("window_start")))
            .select(F.explode(F.sequence("window_start", F.col("_next") - slide, F.lit(slide).cast("long"))).alias("window_start"),
                    *keys, count))


def sliding_window_counts(df: DataFrame, keys: Sequence[str], time: str, size: int, slide: int,
                          count_col: str = "count") -> DataFrame:
    """Rows per key in every window of ``size`` sliding by ``slide``.

    ``time`` is an integer column (seconds, milliseconds or any unit) and
    ``size`` and ``slide`` are in the same unit; ``size`` must be a multiple of
    ``slide``. Returns ``window_start``, ``window_end`` (integers), the keys and
    ``count_col``.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    keys = list(keys)
    per_bucket = (df.groupBy(*keys, bucket_start(time, slide).alias("_bucket"))
                  .agg(F.count(F.lit(1)).alias(count_col)))
    if size == slide:
        counted = per_bucket.withColumnRenamed("_bucket", "window_start")
    else:
        counted = window_sums(per_bucket, keys, "_bucket", count_col, size, slide)
    return counted.select("window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
                          *keys, count_col)


def seconds_to_timestamps(df: DataFrame, cols: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """Replace epoch-second integer columns by UTC timestamps."""
    return df.withColumns({c: F.timestamp_seconds(c) for c in cols})


def millis_to_timestamps(df: DataFrame, cols: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """Replace epoch-millisecond integer columns by UTC timestamps."""
    return df.withColumns({c: F.timestamp_millis(c) for c in cols})


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace a window struct by ``window_start`` and ``window_end`` columns, first."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(F.col(f"{window_col}.start").alias("window_start"),
                     F.col(f"{window_col}.end").alias("window_end"), *rest)
