"""Near-duplicates by SimHash: fingerprints compared exactly, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from tidewater.llm.components import connected_components
from tidewater.llm.tables import documents, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
TILE = 1 << 15
# Rows that share one choice of partners, and rows compared in one numpy call.
ROWS_AT_ONCE = 64
ROWS_IN_CACHE = 8
# The four quarters of a fingerprint, whose set bits are counted apart.
QUARTERS = [0xFFFF, 0xFFFF << 16, 0xFFFF << 32, 0xFFFF << 48]


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of a text's word shingles, each as often as it occurs.

    Words lie between ASCII white space, with A-Z in lower case. A text of fewer
    than ``width`` words is one shingle; without words the result is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:max(0, len(words) - width)] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[min(width, len(words)) - 1:].tolist())],
                         np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(width: int):
    @arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_buffer().to_pybytes(), width) for t in texts], np.uint64).view(np.int64))

    return of


def _quarter_bits(prints: np.ndarray) -> np.ndarray:
    return np.stack([np.bitwise_count(prints & np.uint64(q)) for q in QUARTERS]).astype(np.int8)


def _joined(root: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Smallest member of each node's group, after the links ``u, v`` are added."""
    while True:
        a, b = root[u], root[v]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (further := root[root]).tobytes() != root.tobytes():
            root = further


def close_pairs_forest(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever lies within ``radius`` bits across two tiles.

    Every pair is compared, except where the set bits of some quarters differ
    by more than ``radius`` already. Of the links found, a forest is returned:
    each fingerprint with the first of its group, so dense groups stay small.
    A tile may be compared with itself: equal fingerprints need no link.
    """
    left = left[np.lexsort(_quarter_bits(left)[::-1])]
    bits, rows = _quarter_bits(right), _quarter_bits(left)
    nodes, root = np.concatenate([left, right]), np.arange(len(left) + len(right))
    for at in range(0, len(left), ROWS_AT_ONCE):
        some = rows[:, at:at + ROWS_AT_ONCE]
        near = np.flatnonzero(sum(np.maximum(np.maximum(low - b, b - high), 0)
                                  for low, high, b in zip(some.min(axis=1), some.max(axis=1), bits)) <= radius)
        partners = right[near]
        for row in range(at, min(at + ROWS_AT_ONCE, len(left)) if len(near) else at, ROWS_IN_CACHE):
            # Less one: a fingerprint and itself wrap round to 255 bits.
            further = np.bitwise_count(left[row:row + ROWS_IN_CACHE, None] ^ partners) - np.uint8(1)
            if further.min() < radius:
                i, j = np.nonzero(further < radius)
                root = _joined(root, i + row, near[j] + len(left))
    linked = np.flatnonzero(nodes[root] != nodes)
    return nodes[linked], nodes[root[linked]]


def _compare_tiles(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right")):
                u, v = close_pairs_forest(*(np.array(x.values).view(np.uint64) for x in (left, right)), radius)
                yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    return run


def close_links(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``u, v`` that connect all of ``prints.print`` (distinct) within ``radius`` bits of each other.

    Fingerprints are put in order of the set bits in each quarter and cut into
    tiles. The driver sees only how many fingerprints have each of the 17**4
    possible counts, and lists the tile pairs whose counts come within the
    radius; each such pair is compared in one task.
    """
    cells = F.concat_ws(" ", *[F.lpad(F.bit_count(F.col("print").bitwiseAND(F.lit(np.uint64(q).astype(np.int64).item()))).cast("string"), 2, "0")
                               for q in QUARTERS])
    placed = prints.withColumn("cell", cells)
    counts = sorted(placed.groupBy("cell").count().collect())
    if not counts:
        return prints.select(F.col("print").alias("u"), F.col("print").alias("v"))
    ends = np.cumsum([c["count"] for c in counts])
    first, last = (ends - [c["count"] for c in counts]) // tile, (ends - 1) // tile
    boxes = {}
    for cell, a, b in zip(counts, first.tolist(), last.tolist()):
        bits = np.array(cell["cell"].split(), np.int16)
        for t in range(a, b + 1):
            low, high = boxes.get(t, (bits, bits))
            boxes[t] = np.minimum(low, bits), np.maximum(high, bits)
    low, high = (np.stack([boxes[t][k] for t in range(len(boxes))]) for k in (0, 1))
    pairs = []
    for t in range(len(boxes)):
        gap = np.maximum(low[t:] - high[t], 0) + np.maximum(low[t] - high[t:], 0)
        pairs += [(t, t + int(k)) for k in np.flatnonzero(gap.sum(axis=1) <= radius)]
    spark = prints.sparkSession
    spans = spark.createDataFrame([(c["cell"], a, b - a + 1) for c, a, b in zip(counts, first.tolist(), last.tolist())],
                                  "cell string, first_tile long, tiles long")
    tiles = stored(placed.join(spans, "cell").withColumn("tile", F.col("first_tile") + F.pmod(F.xxhash64("print"), "tiles"))
                   .groupBy("tile").agg(F.collect_list("print").alias("prints")), "tiles")
    wanted = spark.createDataFrame(pairs, "a long, b long")
    joined = wanted.join(tiles.select(F.col("tile").alias("a"), F.col("prints").alias("left")), "a") \
        .join(tiles.select(F.col("tile").alias("b"), F.col("prints").alias("right")), "b")
    return joined.select("left", "right").mapInArrow(_compare_tiles(radius), "u long, v long")


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, width: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of texts linked by close fingerprints: ``id_col, fingerprint, component_id``, a row per input row.

    Two texts are linked when their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest id that a chain of links reaches.
    Null and empty texts have fingerprint 0 and link like any other. Repeated
    rows get the same answer each. An empty table gives an empty result.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), _fingerprints(width)(
        F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("print")), "fingerprints")
    distinct = stored(marked.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct.select("print"), max_bits)).withColumnRenamed("u", "print")
    grouped = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    component = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Read from files, so that adaptive execution may split the join of a very common fingerprint.
    answers = stored(grouped.join(component, "root").select("print", "component_id"), "fingerprint-groups")
    return marked.join(answers, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str, text_col: str, width: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates: the one with the smallest id.

    Where an id is repeated, a digest of the text tells its rows apart.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_col).alias("text"))
    groups = near_duplicate_groups(rows, "key", "text", width, max_bits)
    dropped = stored(groups.where("key != component_id").select("key").distinct(), "dropped-near-duplicates")
    return rows.join(dropped, "key", "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, four bits."""
    return near_duplicate_groups(documents(spark, data_dir), "doc_id", "text")
