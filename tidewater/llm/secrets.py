"""Secret scan: credential patterns, and how widely each value is owned in the corpus."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.llm.tables import documents, stored

# kind, pattern, group that holds the value, least length of the value. A run
# of hex digits or key characters is matched whole, so its least length may
# stand in the pattern; an assignment that is too short still uses up its text.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGN, 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("opaque", r"[A-Za-z0-9_-]{24,}", 0, 24),
]
KINDS = [p[0] for p in PATTERNS]
OPAQUE = KINDS.index("opaque")
# A key of no known form must at least mix letters and digits. One pattern for
# both would look for a digit anew after each letter of a long word.
LIVE_LOOKING = "[0-9]", "[A-Za-z]"
MAX_OWNERS = 1
MAX_REPOSITORIES = 1
# Matches of one text whose positions are worked out together.
BLOCK = 256

SPANS = "array<struct<start:int,kind:int,end:int,value:bigint>>"


def _matches(text: Column, kind: int) -> Column:
    """Spans of the leftmost, non-overlapping matches whose value is long enough.

    ``split`` gives the text between matches and ``regexp_extract_all`` the
    matches; running lengths turn both into positions, in code points. Lengths
    run within blocks of matches and then over the blocks: an array that grows
    is copied at every step, so one as long as all matches would cost their square.
    """
    _, pattern, group, least = PATTERNS[kind]
    none = F.array().cast(SPANS)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.arrays_zip(whole.alias("whole"), value.alias("value"),
                          F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("gap"))

    def judged(piece: Column) -> Column:
        keep = F.length(piece["value"]) >= least
        if kind == OPAQUE:
            keep = reduce(and_, [piece["value"].rlike(p) for p in LIVE_LOOKING], keep)
        return F.struct(F.length(piece["gap"]).alias("gap"), F.length(piece["whole"]).alias("length"), keep.alias("keep"),
                        F.xxhash64(piece["value"]).alias("value"))

    def step(seen: Column, piece: Column) -> Column:
        begin = seen["at"] + piece["gap"]
        end = begin + piece["length"]
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["value"])).cast(SPANS)
        return F.struct(end.alias("at"), F.when(piece["keep"], F.concat(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    def shifted(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), span["kind"], (span["end"] + by).alias("end"), span["value"])

    def chain(seen: Column, block: Column) -> Column:
        moved = F.array(F.transform(block["spans"], lambda s: shifted(s, seen["at"]))).cast(f"array<{SPANS}>")
        return F.struct((seen["at"] + block["at"]).alias("at"), F.concat(seen["spans"], moved).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    # One array of narrow pieces, evaluated once, is cut into blocks.
    blocks = F.transform(F.array(F.transform(pieces, judged)), lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")),
        lambda k: F.aggregate(F.slice(all_, k * BLOCK + 1, F.lit(BLOCK)), start, step)))[0]
    spans = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans")), chain)["spans"]
    return F.when(text.rlike(pattern), F.flatten(spans)).otherwise(none)


def _apart_from_named(hits: DataFrame) -> DataFrame:
    """``hits`` without the opaque keys that touch a named match of their text.

    A named match that starts no later touches a key if it ends after the key's
    start, a later one if it starts before the key's end. Both are running
    extremes over a text's matches in order.
    """
    def so_far(order: Column) -> WindowSpec:
        return Window.partitionBy("scan_row").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    named = F.col("kind") != OPAQUE
    reach = F.max(F.when(named, F.col("end"))).over(so_far(F.asc("start")))
    ahead = F.min(F.when(named, F.col("start"))).over(so_far(F.desc("start")))
    touched = F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(ahead < F.col("end"), F.lit(False))
    return hits.withColumn("touched", touched).where(named | ~F.col("touched")).drop("touched")


def _holders(places: DataFrame, by: str) -> DataFrame:
    """How many different ``by`` hold each value, every text counted once: ``value, holders``.

    A text that several hold is put down to the one with most texts of that
    value, so whoever has all of them counts as the only holder.
    """
    held = places.select("value", "digest", F.coalesce(by, F.lit("")).alias("holder")).distinct()
    reach = held.groupBy("value", "holder").agg(F.count("*").alias("n"))
    homes = held.join(reach, ["value", "holder"]).groupBy("value", "digest").agg(
        F.max(F.struct("n", "holder"))["holder"].alias("holder"))
    return homes.groupBy("value").agg(F.count_distinct("holder").alias("holders"))


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each value: ``value, repositories, owners``.

    Copies of one text (equal ``digest``) are one place, whoever holds them.
    Repeats within a repository are combined before the shuffle, so a value
    copied everywhere costs one row per text, repository and task.
    """
    places = stored(candidates.select("value", "digest", "repository", "owner").distinct(), "secret-places")
    return _holders(places, "repository").withColumnRenamed("holders", "repositories") \
        .join(_holders(places, "owner").withColumnRenamed("holders", "owners"), "value")


def scan_secrets(docs: DataFrame, text_col: str, repository: Column, owner: Column,
                 keep: list[str], max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Credentials in every text, told apart by how widely the same value is held.

    Returns one row per input row: the columns ``keep``, ``base`` (spans of
    the named patterns) and ``spans`` (those and the live opaque keys), as
    arrays of ``start, kind, end, value, live`` in order of position. ``live``
    is false for values in more than ``max_repositories`` repositories and of
    more than ``max_owners`` owners: such values are examples copied from place
    to place. Copies of one text count as one place for both. Positions
    count code points; ends are exclusive. An opaque key within a named match
    isn't reported again. Null and empty texts give empty arrays, a null
    repository or owner counts as one of its own, repeated rows are scanned
    each for themselves, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(*[_matches(text, k) for k in range(OPAQUE)])
    found = stored(docs.select(F.struct(*keep).alias("row"), repository.alias("repository"), owner.alias("owner"),
                               F.xxhash64(text).alias("digest"), F.concat(base, _matches(text, OPAQUE)).alias("found"))
                   .withColumn("scan_row", F.monotonically_increasing_id()), "secret-spans")
    hits = stored(_apart_from_named(found.select("scan_row", "digest", "repository", "owner", F.inline("found"))), "secret-hits")
    few = (F.col("owners") <= max_owners) | (F.col("repositories") <= max_repositories)
    owned = ownership(hits).select("value", few.alias("live"))
    judged = hits.join(owned, "value").where((F.col("kind") != OPAQUE) | F.col("live")) \
        .groupBy("scan_row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value", "live"))).alias("all"))
    spans = F.coalesce("all", F.array().cast("array<struct<start:int,kind:int,end:int,value:bigint,live:boolean>>"))
    return found.join(judged, "scan_row", "left").select(
        "row.*", F.filter(spans, lambda s: s["kind"] != OPAQUE).alias("base"), spans.alias("spans"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document. A source is a repository; its owner is what stands before a slash."""
    source = F.col("source")
    found = scan_secrets(documents(spark, data_dir), "text", source, F.split(source, "/")[0], ["doc_id"])

    def count(of: str, condition) -> Column:
        return F.size(F.filter(of, condition)).cast("long")

    def of_kind(kind: int) -> Column:
        # A condition with a second parameter, even one with a default, would be given the span's index for it.
        return count("base", lambda s: s["kind"] == kind)

    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{KINDS[k]}") for k in range(OPAQUE)],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        count("spans", lambda s: s["live"]).alias("n_live"), count("spans", lambda s: ~s["live"]).alias("n_copied"))
