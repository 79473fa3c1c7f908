"""Operators that depend on arrival order: running totals, per-record
changelogs, count windows and arrival-ordered watermarks.

A DataFrame has no order, so each operator takes explicit ``order`` columns
that are unique within a key, and a ``chunk`` expression that cuts the order
into consecutive ranges (for example ``line_id div 1048576``): every row of a
smaller chunk comes before every row of a larger one.

Prefix aggregates are computed in two distributed passes instead of one window
over a whole key, which would put a hot key, or the whole table when there is
no key, into a single task:

1. within each (key, chunk), a running window over at most one chunk of rows;
2. per (key, chunk), the chunk's total; a running window over those totals
   gives what all earlier chunks contribute, and is joined back.

The second pass sees one row per key and chunk, a table whose size is the
input's divided by the chunk length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk for prefix computations over arrival order.
CHUNK_ROWS = 1 << 20

_AGG = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}
# How chunk totals combine into a prefix over earlier chunks.
_COMBINE = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _merge(kind: str, within: Column, earlier: Column) -> Column:
    if kind == "count":
        return (F.coalesce(within, F.lit(0)) + F.coalesce(earlier, F.lit(0))).cast("long")
    if kind == "sum":
        return F.when(within.isNull(), earlier).when(earlier.isNull(), within).otherwise(within + earlier)
    if kind == "max":
        return F.greatest(within, earlier)
    return F.least(within, earlier)


def prefix_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                      chunk: Column, aggs: dict[str, tuple[str, Column | str]],
                      inclusive: bool = False, null_keys: bool = True) -> DataFrame:
    """Add, per row, aggregates over the earlier rows of its key in ``order``.

    ``aggs`` maps an output column to ``(kind, column)`` with kind one of
    count, sum, max, min. With ``inclusive`` the row itself is included.
    A count over no rows is 0; other aggregates over no rows are NULL. Where no
    key is NULL, ``null_keys=False`` saves a shuffle of all rows.
    """
    keys = list(keys)
    order = [_col(c) for c in order]
    d = df.withColumn("_chunk", chunk)
    frame_end = Window.currentRow if inclusive else -1
    w_in = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    d = d.withColumns({f"_w_{out}": _AGG[kind](_col(c)).over(w_in) for out, (kind, c) in aggs.items()})

    totals = d.groupBy(*keys, "_chunk").agg(
        *[_AGG[kind](_col(c)).alias(f"_t_{out}") for out, (kind, c) in aggs.items()])
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*keys, "_chunk", *[
        _COMBINE[kind](F.col(f"_t_{out}")).over(w_chunks).alias(f"_e_{out}")
        for out, (kind, _) in aggs.items()])
    e = earlier.alias("_e")
    cond = reduce(lambda a, b: a & b,
                  [d[k].eqNullSafe(e[k]) if null_keys else d[k] == e[k] for k in keys] + [d["_chunk"] == e["_chunk"]])
    joined = d.join(e, cond, "left").select(
        d["*"], *[e[f"_e_{out}"] for out in aggs])
    merged = joined.withColumns({out: _merge(kind, F.col(f"_w_{out}"), F.col(f"_e_{out}"))
                                 for out, (kind, _) in aggs.items()})
    return merged.drop("_chunk", *[f"_w_{o}" for o in aggs], *[f"_e_{o}" for o in aggs])


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], chunk: Column,
                  out: str = "running_count") -> DataFrame:
    """Number each row within its key, 1, 2, 3, ... in ``order``. Keys must not be NULL."""
    return prefix_aggregates(df, keys, order, chunk, {out: ("count", F.lit(1))}, inclusive=True, null_keys=False)


def _window_sums(numbered: DataFrame, key: str, size: int, slide: int) -> DataFrame:
    """Sum of ``_value`` in each window that ends at a row marked ``_new``.

    Every row goes to the windows that cover it. They are summed before the
    shuffle, so a hot key sends little more than one row per window.
    """
    occurrence = F.col("occurrence")
    spread = numbered.select(key, "occurrence", "_value", "_new",
                             F.explode(F.sequence(occurrence, occurrence + (size - 1))).alias("_end"))
    sums = spread.where(F.col("_end") % slide == 0).groupBy(key, "_end").agg(
        F.sum("_value").cast("long").alias("window_sum"), F.max(F.col("_new") & (occurrence == F.col("_end"))).alias("_fires"))
    return sums.where("_fires").select(key, F.col("_end").alias("occurrence"), "window_sum")


def count_window_sum(df: DataFrame, key: str, value: Column | str, order: Sequence[Column | str],
                     chunk: Column, size: int = 5, slide: int = 2) -> DataFrame:
    """Count window of ``size`` rows sliding by ``slide``, per key.

    Number each key's rows from 1 in ``order``; at every occurrence ``k`` that
    is a multiple of ``slide``, emit the sum of ``value`` over occurrences
    ``k-size+1`` to ``k`` that exist. No row needs its neighbours in the same
    task. Keys must not be NULL. Returns ``key``, ``occurrence`` and ``window_sum``.
    """
    numbered = running_count(df.withColumns({"_value": _col(value), "_new": F.lit(True)}), [key], order, chunk, "occurrence")
    return _window_sums(numbered, key, size, slide)


def retract_changelog(df: DataFrame, keys: Sequence[str], seq: str, chunk: Column,
                      max_of: str, max_col: str = "max_value", count_col: str = "row_count",
                      carry: Sequence[str] = (), initial: DataFrame | None = None) -> DataFrame:
    """Changelog of a running (max, count) aggregate per key, in ``seq`` order.

    A key's first row emits an add of the statistics after it; each later row
    emits a retraction of the previous statistics and an add of the new ones,
    so a key with n rows gives 2n-1 changes. Returns ``seq``, ``is_add``, the
    keys, ``max_col``, ``count_col`` and the ``carry`` columns of the row that
    caused the change.

    ``initial`` holds each key's statistics before these rows (``keys``,
    ``max_col``, ``count_col``), so a stream can continue its changelog batch
    by batch; its first row per key then emits a retraction too.
    """
    carry = list(carry)
    p = prefix_aggregates(df, keys, [seq], chunk,
                          {"_mx": ("max", max_of), "_n": ("count", F.lit(1))}, inclusive=False)
    if initial is not None:
        state = initial.select(*keys, F.col(max_col).alias("_mx0"), F.col(count_col).alias("_n0"))
        p = (p.join(state, list(keys), "left")
             .withColumn("_mx", F.greatest(F.col("_mx"), F.col("_mx0")))
             .withColumn("_n", F.col("_n") + F.coalesce(F.col("_n0"), F.lit(0)))
             .drop("_mx0", "_n0"))
    adds = p.select(F.col(seq).alias("seq"), F.lit(True).alias("is_add"), *keys,
                    F.greatest(F.col("_mx"), F.col(max_of)).alias(max_col),
                    (F.col("_n") + 1).alias(count_col), *carry)
    retracts = p.where(F.col("_n") > 0).select(
        F.col(seq).alias("seq"), F.lit(False).alias("is_add"), *keys,
        F.col("_mx").alias(max_col), F.col("_n").cast("long").alias(count_col), *carry)
    return adds.unionByName(retracts)


def watermark_before(df: DataFrame, order: Sequence[Column | str], chunk: Column, time: str,
                     delay: int, out: str = "watermark") -> DataFrame:
    """Arrival-ordered watermark: greatest ``time`` of all earlier rows minus ``delay``.

    NULL for the first row. ``time`` and ``delay`` share a unit.
    """
    p = prefix_aggregates(df, [], order, chunk, {"_latest": ("max", time)}, inclusive=False)
    return p.withColumn(out, F.col("_latest") - F.lit(delay)).drop("_latest")


def count_window_continue(rows: DataFrame, key: str, value: Column | str, order: Sequence[Column | str],
                          chunk: Column, state: DataFrame | None, size: int = 5, slide: int = 2
                          ) -> tuple[DataFrame, DataFrame]:
    """Continue a count window over new ``rows`` from the ``state`` left by earlier rows.

    ``state`` has one row per key: ``seen`` (occurrences so far) and ``tail``,
    the last ``size - 1`` occurrences as ``array<struct<occurrence, value>>``.
    Returns the fired windows of the new rows (``key, occurrence,
    window_sum``) and the new state. Each key's state is bounded by ``size``,
    so a stream can run this per micro-batch.
    """
    numbered = prefix_aggregates(rows.withColumn("_v", _col(value).cast("long")), [key], order, chunk,
                                 {"_k": ("count", F.lit(1))}, inclusive=True)
    if state is not None:
        numbered = numbered.join(state.select(key, F.col("seen").alias("_seen")), key, "left")
    else:
        numbered = numbered.withColumn("_seen", F.lit(None).cast("long"))
    new = numbered.select(key, (F.col("_k") + F.coalesce("_seen", F.lit(0))).alias("occurrence"),
                          F.col("_v").alias("value"), F.lit(True).alias("_new"))
    values = new
    if state is not None:
        old = state.select(key, F.explode("tail").alias("_t")).select(
            key, F.col("_t.occurrence").alias("occurrence"), F.col("_t.value").alias("value"),
            F.lit(False).alias("_new"))
        values = new.unionByName(old)
    windows = _window_sums(values.withColumnRenamed("value", "_value"), key, size, slide)
    seen = values.groupBy(key).agg(F.max("occurrence").alias("seen"))
    tail = (values.join(seen, key).where(F.col("occurrence") > F.col("seen") - (size - 1))
            .groupBy(key, "seen").agg(F.sort_array(F.collect_list(F.struct("occurrence", "value"))).alias("tail")))
    return windows, tail.select(key, "seen", "tail")


def gap_sessions(df: DataFrame, key: str, time: str, gap: int, chunk: Column, count_col: str = "event_count") -> DataFrame:
    """Sessions of each key: a row more than ``gap`` after the one before it opens a new one.

    Returns ``key``, ``start`` and ``end`` (times of the first and last row) and
    ``count_col``. Rows may come in any order. A key with very many rows is cut
    into chunks of time; a session may run across any number of them. Keys must
    not be NULL.
    """
    moments = df.groupBy(key, time).agg(F.count(F.lit(1)).alias("_n"))
    before = prefix_aggregates(moments, [key], [time], chunk, {"_before": ("max", time)}, null_keys=False)
    opens = F.when(F.col("_before").isNull() | (F.col(time) - F.col("_before") > gap), 1).otherwise(0)
    numbered = prefix_aggregates(before.withColumn("_opens", opens), [key], [time], chunk, {"_session": ("sum", "_opens")},
                                 inclusive=True, null_keys=False)
    return numbered.groupBy(key, "_session").agg(
        F.min(time).alias("start"), F.max(time).alias("end"), F.sum("_n").alias(count_col)).drop("_session")


def successor_pairs(df: DataFrame, key: str, time: str, item: str, chunk: Column) -> DataFrame:
    """Each row's ``item`` with that of the very next row of its key: columns ``item`` and ``next_item``.

    Rows follow each other by ``time``, then ``item``. The last row of a key gives no
    pair. The row before is the greatest earlier one, so chunks of a busy key
    need no neighbours in the same task. Keys must not be NULL.
    """
    p = prefix_aggregates(df, [key], [time, item], chunk, {"_last": ("max", F.struct(time, item))}, null_keys=False)
    return p.where(F.col("_last").isNotNull()).select(F.col(f"_last.{item}").alias("item"), F.col(item).alias("next_item"))


def value_history(df: DataFrame, key: str, order: str, values: Sequence[str], chunk: Column) -> DataFrame:
    """Rows that change the state of their key, with the state after them.

    A row supplies the values that aren't NULL; the others stay as they were. Its
    key's first row always counts as a change. Returns ``key``, ``order`` and the
    ``values`` in force from that row on. A NULL ``order`` comes first. Keys must
    not be NULL.
    """
    supplied = {f"_b_{v}": ("max", F.when(F.col(v).isNotNull(), F.struct(F.col(order).alias("o"), F.col(v).alias("v"))))
                for v in values}
    p = prefix_aggregates(df, [key], [order], chunk, {**supplied, "_earlier": ("count", F.lit(1))}, null_keys=False)
    after = {v: F.coalesce(F.col(v), F.col(f"_b_{v}.v")) for v in values}
    changed = reduce(lambda a, b: a | b, [~after[v].eqNullSafe(F.col(f"_b_{v}.v")) for v in values])
    return p.where((F.col("_earlier") == 0) | changed).select(key, order, *[after[v].alias(v) for v in values])
