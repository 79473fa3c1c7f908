"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
NEWTON_STEPS = 40
TOLERANCE = 1e-4
ROUNDING_BINS = 4096


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target tokens of each source: ``source, source_size, docs, target``.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn and
    share the total of all sizes by weight. No target exceeds ``max_copies``
    times its source's size; what that cuts off is shared again among the
    others by weight. In the order of size over weight the capped sources come
    first, so one pass of running sums finds them all. The work is on one row
    per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1) \
        .withColumn("cap", F.lit(float(max_copies)) * F.col("source_size"))
    whole = Window.partitionBy()
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    left = (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) \
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    shares = weighed.withColumn("level", left).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    # Every source after the first uncapped one has the level of that one.
    level = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(whole)
    return shares.withColumn("level", level["level"]).select(
        "source", "source_size", "docs",
        F.when(F.col("capped"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target"))


def _rate(size, tilt, mean, max_copies):
    """Copies a document should have: exp(tilt * size / mean), at most ``max_copies``."""
    return F.least(F.exp(F.least(tilt * size / mean, F.lit(50.0))), F.lit(float(max_copies)))


def balance(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Tilt of each source for which its expected tokens meet the target.

    Among all rates between 0 and ``max_copies`` that meet the target, those
    nearest to one copy a document (in relative entropy) are ``exp(tilt *
    size)``, cut at the maximum. The tilt minimises a convex function of one
    variable per source. Newton steps find it for all sources at once; a
    bracket around the root takes over where a step would leave it. Each
    step is an aggregation over the distinct (source, size) pairs. Returns
    ``source, source_size, target, mean, tilt``.
    """
    pairs = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    state = stored(targets.select(
        "source", "source_size", "target", (F.col("source_size") / F.greatest("docs", F.lit(1))).alias("mean"),
        F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
        (F.col("source_size") == 0).alias("done")), "tilts")
    for _ in range(NEWTON_STEPS):
        if state.where("NOT done").isEmpty():
            break
        open_ = pairs.join(state.where("NOT done"), pairs.source.eqNullSafe(state.source)).select(
            state.source, "n", "size", "mean", _rate(F.col("size"), F.col("tilt"), F.col("mean"), max_copies).alias("rate"))
        sums = open_.groupBy("source").agg(
            F.sum(F.col("n") * F.col("rate") * F.col("size")).alias("tokens"),
            F.sum(F.when(F.col("rate") < max_copies, F.col("n") * F.col("rate") * F.col("size") * F.col("size")
                         / F.col("mean")).otherwise(0.0)).alias("slope")).withColumnRenamed("source", "of")
        tilt, gap = F.col("tilt"), F.col("tokens") - F.col("target")
        low = F.when(gap < 0, tilt).otherwise(F.col("low"))
        high = F.when(gap > 0, tilt).otherwise(F.col("high"))
        step = F.when(F.col("slope") > 0, tilt - gap / F.col("slope"))
        # Without a usable step: halve the bracket, or widen it while it is open.
        halved = F.when(F.col("new_low").isNull(), F.col("new_high") * 2 - 1) \
            .when(F.col("new_high").isNull(), F.col("new_low") * 2 + 1) \
            .otherwise((F.col("new_low") + F.col("new_high")) / 2)
        inside = F.col("step").isNotNull() & (F.abs(F.col("step") - tilt) <= 4 + F.abs(tilt)) \
            & (F.col("new_low").isNull() | (F.col("step") > F.col("new_low"))) \
            & (F.col("new_high").isNull() | (F.col("step") < F.col("new_high")))
        met = F.coalesce(F.abs(gap) <= F.col("target") * TOLERANCE, F.lit(True))
        state = stored(
            state.join(sums, state.source.eqNullSafe(sums.of), "left").withColumns(
                {"new_low": low, "new_high": high, "step": step, "met": F.col("done") | met})
            .select("source", "source_size", "target", "mean",
                    F.when(F.col("met"), tilt).when(inside, F.col("step")).otherwise(halved).alias("tilt"),
                    F.when(F.col("met"), F.col("low")).otherwise(F.col("new_low")).alias("low"),
                    F.when(F.col("met"), F.col("high")).otherwise(F.col("new_high")).alias("high"),
                    F.col("met").alias("done")), "tilts")
    return state.select("source", "source_size", "target", "mean", "tilt")


def _rounded(size: Column, id_: Column, plan: str, max_copies: int) -> tuple[Column, Column]:
    """Copies a document has for certain, and its place (0 to 1) in line for one more.

    A hash of the id draws the place. A document whose rate has fraction p
    stands before the middle with probability p.
    """
    draw = (F.pmod(F.xxhash64(id_), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    rate = F.when(size > 0, _rate(size, F.col(f"{plan}.tilt"), F.col(f"{plan}.mean"), max_copies)).otherwise(1.0)
    whole = F.least(F.floor(rate + 1e-9), F.lit(max_copies)).cast("long")
    part = F.greatest(rate - whole, F.lit(0.0))
    place = F.when((whole >= max_copies) | (size == 0), 1.0).when(draw < part, draw / part / 2) \
        .otherwise(0.5 + (draw - part) / (1 - part) / 2)
    return whole, F.least(F.floor(place * ROUNDING_BINS), F.lit(ROUNDING_BINS - 1)).cast("int")


def mixing_plan(sizes: DataFrame, id_col: str, max_copies: int = MAX_COPIES) -> DataFrame:
    """What each source's documents need to know to settle their copies; one row per source.

    ``sizes`` has ``id_col, source, size``. A rate's whole part is taken outright. Its
    fraction is settled by the place in line: the first ones of a source get a
    further copy until its target is reached. The line is binned, so that point
    (``last_bin``) comes from a small histogram and not from a sort.
    """
    tilts = balance(sizes, source_targets(sizes, max_copies), max_copies)
    joined = sizes.join(tilts.select(F.struct("*").alias("plan")), F.col("source").eqNullSafe(F.col("plan.source")))
    whole, place = _rounded(F.col("size"), F.col(id_col), "plan", max_copies)
    bins = joined.select("source", F.col("plan.target").alias("target"), "size", whole.alias("whole"), place.alias("bin")) \
        .groupBy("source", "target", "bin").agg(
            F.sum(F.when(F.col("whole") < max_copies, F.col("size")).otherwise(0)).alias("more"),
            F.sum(F.col("whole") * F.col("size")).alias("taken"))
    per_source = Window.partitionBy("source")
    upto = per_source.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    off = F.sum("taken").over(per_source) + F.sum("more").over(upto) - F.col("target")
    ends = bins.withColumn("off", off).groupBy("source").agg(
        F.min(F.struct(F.abs("off").alias("off"), "bin")).alias("best"),
        F.min_by(F.abs(F.col("off") - F.col("more")), "bin").alias("none_off"))
    # The last bin to get a copy is the one that ends nearest the target; -1 for none.
    last = ends.select(F.col("source").alias("of"), F.when(F.col("none_off") <= F.col("best.off"), -1)
                       .otherwise(F.col("best.bin")).alias("last_bin"))
    return stored(tilts.join(last, tilts.source.eqNullSafe(last.of)).drop("of"), "mixing-plan")


def mix(docs: DataFrame, id_col: str, source_col: str, size: Column, max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies of each document that mix the sources to their targets.

    Returns ``row`` (the input row as a struct), ``size``, ``source_size``,
    ``target`` and ``copies`` (0 to ``max_copies``). Documents meet only the
    small plan of their source, so texts don't move. Reruns give the same
    copies, and repeated rows get the same number each. Documents without
    tokens take one copy; a source of such documents has target 0. A null
    source is a source of its own. An empty table gives an empty result.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    plan = mixing_plan(sizes, "id", max_copies).select(F.struct("*").alias("plan"))
    whole, place = _rounded(F.col("size"), F.col("id"), "plan", max_copies)
    more = (place <= F.col("plan.last_bin")) & (whole < max_copies) & (F.col("size") > 0)
    return docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       size.alias("size")) \
        .join(plan, F.col("source").eqNullSafe(F.col("plan.source"))) \
        .select("row", "size", "plan.source_size", "plan.target", (whole + more.cast("long")).alias("copies"))


def word_count(text: Column) -> Column:
    """Words of a whole text between ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the target mix takes from every document."""
    sizes = stored(documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("words")), "word-sizes")
    return mix(sizes, "doc_id", "source", F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
