"""Exact deduplication by content-defined chunks.

Texts are cut into chunks where their own bytes say so. Each chunk gets an
identifier that has been checked against the content of every chunk in the
corpus, and two texts are equal when their ordered lists of identifiers are.
The check moves each distinct chunk once per task; from then on only the short
lists travel, however long or common a document is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

from tidewater.llm.tables import documents, stored

MIN_CHUNK = 512
MAX_CHUNK = 16384
# A cut may follow one in 2**CUT_BITS windows of eight bytes, on average.
CUT_BITS = 10
# Odd 64-bit constant that spreads a window's bits upwards (2**64 over the golden ratio).
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def cut_places(data: np.ndarray) -> np.ndarray:
    """Positions after each window of eight bytes whose spread value calls for a cut."""
    if len(data) <= MIN_CHUNK:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(data, 8)
    hits = [np.flatnonzero(np.ascontiguousarray(windows[at:at + (1 << 18)]).view(np.uint64).ravel() * SPREAD
                           < np.uint64(1 << (64 - CUT_BITS))) + at + 8
            for at in range(0, len(windows), 1 << 18)]
    return np.concatenate(hits)


def chunk_ends(data: np.ndarray) -> list[int]:
    """End of every chunk: the first cut past the least length, or else the greatest length.

    An empty text is one empty chunk.
    """
    cuts, ends, at = cut_places(data), [], 0
    while len(data) - at > MIN_CHUNK:
        k = np.searchsorted(cuts, at + MIN_CHUNK)
        at = min(int(cuts[k]) if k < len(cuts) else len(data), at + MAX_CHUNK)
        ends.append(at)
    if at < len(data) or not ends:
        ends.append(len(data))
    return ends


@arrow_udf(ArrayType(IntegerType()))
def _chunk_ends(texts: pa.Array) -> pa.Array:
    return pa.array([chunk_ends(np.frombuffer(t.as_buffer(), np.uint8)) for t in texts], pa.list_(pa.int32()))


def _chunks(text: Column) -> Column:
    """The chunks of a text, as binaries in order."""
    ends = _chunk_ends(text)
    return F.transform(F.arrays_zip(F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1)).alias("start"),
                                    ends.alias("end")),
                       lambda c: F.substring(text.cast("binary"), c["start"] + 1, c["end"] - c["start"]))


def _identifier(chunk: Column, seed: int) -> Column:
    """128 bits of a chunk: two hashes that start from different seeds."""
    return F.struct(F.xxhash64(F.lit(seed), chunk).alias("a"), F.xxhash64(F.lit(~seed), chunk).alias("b"))


def verified_seed(texts: DataFrame) -> int:
    """A seed under which no two different chunks of ``texts.text`` share an identifier.

    Chunks are grouped by identifier and content, so that copies are combined
    before they move, and any identifier left with two contents rules the seed
    out.
    """
    seed = 1
    while True:
        chunks = texts.select(F.explode(_chunks(F.col("text"))).alias("chunk")) \
            .select(_identifier(F.col("chunk"), seed).alias("id"), "chunk")
        contents = chunks.groupBy("id", "chunk").agg(F.lit(1).alias("content"))
        if contents.groupBy("id").agg(F.count("*").alias("contents")).where("contents > 1").isEmpty():
            return seed
        seed += 1


def exact_groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Groups of equal texts: ``id_col, keep_id, group_size, kept, text_sha256``, one row per input row.

    Texts are equal when identical byte for byte; null counts as empty. The
    row with the greatest id of a group is kept. Where that row itself is
    repeated, one of the repeats is kept. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    seed = verified_seed(texts)
    listed = stored(texts.select(
        "id", F.transform(_chunks(F.col("text")), lambda c: _identifier(c, seed)).alias("recipe"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("line")), "chunk-recipes")
    # Read from files, so that adaptive execution may split the join of a text with very many copies.
    groups = stored(listed.groupBy("recipe").agg(F.max(F.struct("id", "line")).alias("last"),
                                                 F.count("*").alias("group_size")), "recipe-groups")
    return listed.join(groups, "recipe").select(
        F.col("id").alias(id_col), F.col("last.id").alias("keep_id"), "group_size",
        (F.col("line") == F.col("last.line")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with one row left of each group of equal texts; the columns stay as they are.

    The rows to drop are named by id and text digest. That list holds no
    texts, and Spark broadcasts it only while it is small.
    """
    groups = stored(exact_groups(docs, id_col, text_col).select(
        F.struct(F.col(id_col).alias("id"), "text_sha256").alias("key"), "kept"), "exact-groups")
    stay, go = groups.where("kept").select("key"), groups.where("NOT kept").select("key").distinct()
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col).alias("id"), digest.alias("text_sha256")).alias("key"))
    left = rows.join(stored(go.join(stay, "key", "left_anti"), "dropped-copies"), "key", "left_anti")
    # A kept row may itself be repeated, id and all.
    repeated = stored(go.join(stay, "key", "left_semi"), "repeated-rows")
    if not repeated.isEmpty():
        once = left.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
        left = left.join(repeated, "key", "left_anti").select("key", "row").unionByName(once)
    return left.select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; the copy with the greatest ``doc_id`` stays."""
    return exact_groups(documents(spark, data_dir), "doc_id", "text")
