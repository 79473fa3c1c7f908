"""Top-N per group and the text report of a ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1.

    Spark plans a rank filter over ``row_number`` as a group limit that trims
    each partition to ``n`` rows per group before the shuffle, so a group with
    many rows costs little network traffic.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def contenders(df: DataFrame, group: Sequence[str], value: str, n: int) -> DataFrame:
    """Rows whose ``value`` is among the ``n`` greatest of their group, ties included.

    Ranking these gives the same first ``n`` rows as ranking all, but few are
    left to sort. How often each value occurs in a group tells the least value
    that can still rank. ``df`` is computed twice and every task gets one row per
    group, so this suits groups that are few and large. Rows in a NULL group are left out.
    """
    greater = Window.partitionBy(*group).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    least = (df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_ahead", F.coalesce(F.sum("_rows").over(greater), F.lit(0))).where(F.col("_ahead") < n)
             .groupBy(*group).agg(F.min(value).alias("_least")))
    return df.join(F.broadcast(least), list(group)).where(F.col(value) >= F.col("_least")).drop("_least")


# The hot-items report: a rule of 36 '=' above and below each window's ranking.
REPORT_RULE = "=" * 36


def leaderboard_report(ranked: DataFrame, window_end: str = "window_end", rank: str = "rank",
                       item: str = "item_id", views: str = "view_count") -> DataFrame:
    """One text block per window: a rule, the window time, one line per rank, a rule.

    Each group holds at most the ranking's ``n`` rows, so collecting them into
    one row is bounded.
    """
    line = F.format_string("No%d:  item=%d  views=%d\n", F.col(rank), F.col(item), F.col(views))
    grouped = ranked.groupBy(window_end).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank).alias("r"), line.alias("line")))).alias("_rows"))
    report = F.concat(
        F.lit(REPORT_RULE + "\n"),
        F.lit("time: "), F.date_format(F.col(window_end), "yyyy-MM-dd HH:mm:ss"), F.lit("\n"),
        F.array_join(F.transform("_rows", lambda r: r["line"]), ""),
        F.lit(REPORT_RULE + "\n\n"))
    return grouped.select(window_end, report.alias("report"))
