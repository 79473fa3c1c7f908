"""Prefix trie of conversations, built from fingerprints that compose.

The fingerprint of a sequence of turns is a polynomial in their digests. Those
of two sequences combine into that of the joint one, so a conversation that
takes its head from another one gets the fingerprints of all its prefixes
from sums already known: its texts are never put together. Prefixes with equal
fingerprints are one node once their last turns and their parents agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from tidewater.llm.tables import in_total_order, stored

# Fingerprints are polynomials modulo this prime; the first base is any number below it.
PRIME = (1 << 61) - 1
FIRST_BASE = 0x9E3779B97F4A7C15 % PRIME
GROUP = 5
HEAD_LENGTHS = 9

PIECES = "conv long, piece int, place long, print long, digest binary, n_bytes long"


def _value(digest: bytes) -> int:
    return int.from_bytes(digest[:8]) % PRIME


def _prefixes_in_pieces(base: int):
    """Within each sorted partition: every turn's place in its conversation and the fingerprint up to there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, place, total = None, 0, 0
        for batch in batches:
            places, prints = [], []
            for c, digest in zip(batch.column("conv").to_pylist(), batch.column("digest").to_pylist()):
                if c != conv:
                    conv, place, total = c, 0, 0
                place, total = place + 1, (total * base + _value(digest)) % PRIME
                places.append(place)
                prints.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), batch.column("piece"), pa.array(places, pa.int64()), pa.array(prints, pa.int64()),
                 batch.column("digest"), batch.column("n_bytes")], ["conv", "piece", "place", "print", "digest", "n_bytes"])

    return run


def _joined(base: int):
    """Fingerprint of one sequence followed by another of ``length`` turns."""

    @arrow_udf(LongType())
    def combine(first: pa.Array, second: pa.Array, length: pa.Array) -> pa.Array:
        return pa.array([(a * pow(base, n, PRIME) + b) % PRIME for a, b, n in
                         zip(first.to_pylist(), second.to_pylist(), length.to_pylist())], pa.int64())

    return combine


def _before_last(base: int):
    """Fingerprint of a sequence without its last turn."""
    inverse = pow(base, -1, PRIME)

    @arrow_udf(LongType())
    def parent(prints: pa.Array, digests: pa.Array) -> pa.Array:
        return pa.array([(p - _value(d)) * inverse % PRIME for p, d in zip(prints.to_pylist(), digests.to_pylist())], pa.int64())

    return parent


def prefix_prints(turns: DataFrame, base: int) -> DataFrame:
    """Every turn with the fingerprint of its conversation up to there: ``conv, place, print, digest, n_bytes``.

    Turns are sorted into ranges, so a conversation of any length spreads over
    several tasks. Each range works out its own piece, and the products of the
    earlier pieces are put in front.
    """
    pieces = stored(turns.repartitionByRange("conv", "turn", "digest").withColumn("piece", F.spark_partition_id())
                    .sortWithinPartitions("conv", "turn", "digest").mapInArrow(_prefixes_in_pieces(base), PIECES), "turn-pieces")
    whole = pieces.groupBy("conv", "piece").agg(F.max(F.struct("place", "print")).alias("last"))
    # Only conversations that lie in several ranges have earlier pieces: at most one row per range and range.
    several = whole.join(whole.groupBy("conv").agg(F.count("*").alias("n")).where("n > 1"), "conv")
    earlier = several.alias("a").join(several.alias("b"), F.expr("a.conv = b.conv AND b.piece < a.piece")) \
        .groupBy("a.conv", "a.piece").agg(F.array_sort(F.collect_list(F.struct("b.piece", "b.last"))).alias("before"))

    @arrow_udf(LongType())
    def product(lists: pa.Array) -> pa.Array:
        out = []
        for parts in lists.to_pylist():
            total = 0
            for part in parts:
                total = (total * pow(base, part["last"]["place"], PRIME) + part["last"]["print"]) % PRIME
            out.append(total)
        return pa.array(out, pa.int64())

    front = earlier.select("conv", "piece", product("before").alias("front"),
                           F.aggregate("before", F.lit(0).cast("long"), lambda n, p: n + p["last"]["place"]).alias("places"))
    joined = pieces.join(stored(front, "earlier-pieces"), ["conv", "piece"], "left")
    moved = joined.where("front IS NOT NULL").select(
        "conv", (F.col("place") + F.col("places")).alias("place"), _joined(base)("front", "print", "place").alias("print"),
        "digest", "n_bytes")
    return joined.where("front IS NULL").select("conv", "place", "print", "digest", "n_bytes").unionByName(moved)


def _rebuilt(turns: DataFrame, heads: DataFrame, base: int) -> DataFrame:
    """All prefixes of the rebuilt conversations: ``conv, depth, print, parent, digest, n_bytes, ends``."""
    own = stored(prefix_prints(turns, base), "turn-prints")
    lengths = own.groupBy("conv").agg(F.max("place").alias("length"))
    at = own.select(F.col("conv").alias("of"), F.col("place").alias("upto"), F.col("print").alias("sum"))
    plan = heads.join(lengths, "conv", "left").withColumn("length", F.coalesce("length", F.lit(0))) \
        .join(lengths.select(F.col("conv").alias("source"), F.col("length").alias("source_length")), "source", "left") \
        .withColumn("taken", F.least("head", F.coalesce("source_length", F.lit(0)))) \
        .withColumn("depth_in_all", F.col("taken") + F.greatest(F.col("length") - F.col("head"), F.lit(0)))
    for name, of, upto in (("head_sum", "source", "taken"), ("left_out", "conv", "head")):
        plan = plan.join(at.select(F.col("of").alias(of), F.col("upto").alias(upto), F.col("sum").alias(name)), [of, upto], "left")
    # Replacing the head shifts every later sum by the same amount, times the base for each turn since.
    change = F.pmod(F.coalesce("head_sum", F.lit(0)) - F.coalesce("left_out", F.lit(0)), F.lit(PRIME))
    plan = stored(plan.select("conv", "source", "head", "taken", "depth_in_all", change.alias("change")), "rebuild-plan")
    from_head = plan.join(own.withColumnRenamed("conv", "source"), "source").where("place <= taken").select(
        "conv", F.col("place").alias("depth"), "print", "digest", "n_bytes", "depth_in_all")
    from_own = plan.join(own, "conv").where("place > head").select(
        "conv", (F.col("place") - F.col("head") + F.col("taken")).alias("depth"),
        _joined(base)("change", "print", F.col("place") - F.col("head")).alias("print"), "digest", "n_bytes", "depth_in_all")
    below = from_head.unionByName(from_own).withColumn("parent", _before_last(base)("print", "digest"))
    root = plan.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("print"),
                       F.lit(None).cast("long").alias("parent"), F.lit(None).cast("binary").alias("digest"),
                       F.lit(0).cast("long").alias("n_bytes"), "depth_in_all")
    return below.unionByName(root).withColumn("ends", F.col("depth") == F.col("depth_in_all")).drop("depth_in_all")


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the numbers of each node's conversations, fed one by one, so that no list is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        rows = zip(batch.column("depth").to_pylist(), batch.column("print").to_pylist(), batch.column("conv").to_pylist())
        for key, group in groupby(rows, key=lambda r: r[:2]):
            text = ",".join(str(r[2]) for r in group).encode()
            if key == node:
                digest.update(b"," + text)
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text)
        yield _ends(done)
    if node:
        yield _ends([(*node, digest.hexdigest())])


def _ends(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                                      ["depth", "print", "ends_sha256"])


def prefix_trie(turns: DataFrame, heads: DataFrame, first_base: int = FIRST_BASE) -> DataFrame:
    """Trie of all conversations after their heads have been replaced, one row per node.

    ``turns`` has ``conv, turn, role, text`` and ``heads`` one row per
    conversation: ``conv, source, head``. The conversation is read as the first
    ``head`` turns of ``source`` (all if there are fewer) and then its own turns
    after its first ``head``. A node stands for a distinct sequence of leading
    turns and holds the conversations that start with it: ``conv_id`` (the
    smallest), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (bytes of last turns that sharing saves in the
    subtree) and ``ends_sha256`` (digest of those that end there).

    Null roles and texts count as empty. Turns without a number come first, and
    turns of equal number, repeats included, follow each other in order of their
    digests. Rows without a conversation take no part. Without conversations
    there is no node.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    narrow = stored(turns.where("conv IS NOT NULL").select(
        "conv", "turn", F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes")), "turn-digests")
    heads = stored(heads.where("conv IS NOT NULL").select("conv", "source", F.col("head").cast("long").alias("head")), "heads")
    base = first_base
    while True:
        rows = stored(_rebuilt(narrow, heads, base), "prefixes")
        last = F.struct("parent", "digest")
        groups = stored(rows.groupBy("depth", "print").agg(
            F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
            F.min("parent").alias("parent"), (F.min(last) == F.max(last)).alias("same")), "trie-nodes")
        # Different sequences with one fingerprint: take another base.
        if groups.where("NOT same AND depth > 0").isEmpty():
            return _described(rows, groups)
        base = (base * FIRST_BASE + 1) % PRIME


def _described(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Nodes with what lies below them.

    Every node is put down to its smallest conversation. Those of one
    conversation form a chain down to its end, so a subtree is what its
    members' chains hold from the node on: running sums along the chains give
    all subtrees at once, however deep.
    """
    children = groups.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print")) \
        .agg(F.count("*").alias("n_children"))
    nodes = stored(groups.join(children, ["depth", "print"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")), "nodes-with-children")
    chains = stored(in_total_order(nodes.select("conv_id", "depth", "saved", (F.col("n_children") == 0).alias("leaf")),
                                   ["conv_id", "depth"], "saved"), "chains")
    ends = stored(chains.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.min("size_before").alias("first"), F.max(F.col("size_before") + F.col("saved")).alias("last"),
        F.max(F.col("leaf").cast("int")).alias("leaves")), "chain-ends")
    members = rows.select("depth", "print", "conv")
    # Above its own chain a conversation adds the whole chain; within it, what is left of it.
    above = members.join(ends.withColumnRenamed("conv_id", "conv"), "conv").where("depth < top").select(
        "depth", "print", (F.col("last") - F.col("first")).alias("saved"), "leaves")
    along = chains.join(ends, "conv_id").join(nodes.select("conv_id", "depth", "print"), ["conv_id", "depth"]).select(
        "depth", "print", (F.col("last") - F.col("size_before")).alias("saved"), "leaves")
    subtree = above.unionByName(along).groupBy("depth", "print").agg(
        F.sum("saved").cast("long").alias("saved_tokens"), F.sum("leaves").cast("long").alias("n_leaves"))
    ended = rows.where("ends").select("depth", "print", "conv").repartition("depth", "print") \
        .sortWithinPartitions("depth", "print", "conv").mapInArrow(_end_digests, "depth long, print long, ends_sha256 string")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("saved").join(subtree, ["depth", "print"]).join(ended, ["depth", "print"], "left") \
        .join(parents, ["depth", "parent"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def head_length(conv: Column) -> Column:
    """How many leading turns a conversation takes from the first of its group, by a hash of its number."""
    return F.crc32(conv.cast("string").cast("binary")) % HEAD_LENGTHS


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trie of all conversations, each with its head taken from the first of its group of five."""
    turns = spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet").withColumnRenamed("conv_id", "conv")
    conv = F.col("conv")
    heads = turns.select("conv").distinct().select("conv", (conv - conv % GROUP).alias("source"), head_length(conv).alias("head"))
    return prefix_trie(turns, heads)
