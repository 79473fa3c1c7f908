"""Removal of passages that occur earlier in the corpus, found with suffix arrays.

Each string of ``LENGTH`` bytes is filed under the smallest hash among its
substrings of ``ANCHOR`` bytes, so equal strings meet under one hash wherever
they stand. Neighbouring strings mostly share that hash: they travel as one
stretch, and only if the hash occurs elsewhere too. Equal stretches are combined;
the different ones under a hash are put in suffix order, where equal strings
stand next to each other. A line that very many texts surround differently puts
too many stretches under one hash for one task: those are dealt further, string
by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField,
                               StructType)

from tidewater.llm.suffixes import suffix_array
from tidewater.llm.tables import documents, has_row_keys, stored, with_row_keys

LENGTH = 100
ANCHOR = 32
# The filter of repeated hashes has this many bits for each, within fixed bounds (4 KB to 128 MB).
FILTER_BITS_EACH = 32
MIN_FILTER_BITS, MAX_FILTER_BITS = 15, 30
SUFFIX_TEXT = 1 << 17
# Different stretches under one hash that are put in suffix order together; more are dealt further.
GROUP_STRETCHES = 2048
# No UTF-8 text holds this byte.
BORDER = b"\xff"
_BASE = 0x100000001B3
_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
SPANS = "array<struct<start:int,end:int>>"


def _joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Hashes of substrings made of a left part and a right part of ``size`` bytes."""
    return left * np.uint64(pow(_BASE, size, 1 << 64)) + right


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Mixed hash of every substring of ``ANCHOR`` bytes."""
    h, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < ANCHOR:
        h, size = _joined(h[:-size], h[size:], size), size * 2
    h = h * _MIX_A
    h = (h ^ h >> np.uint64(29)) * _MIX_B
    return h ^ h >> np.uint64(32)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values, covered = pick(values[:-step], values[step:]), covered + step
    return values


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that share their smallest hash: the hash, first byte, end, and whether it occurs twice.

    Only where a string holds its anchor twice can a stretch repeat itself.
    """
    if len(data) < LENGTH:
        none = np.empty(0, np.int32)
        return none.astype(np.int64), none, none, none.astype(bool)
    h = _anchor_hashes(data)
    width = LENGTH - ANCHOR + 1
    least = _sliding(h, width, np.minimum)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    # An anchor is a substring that some string around it has as its smallest.
    around = _sliding(np.pad(least, width - 1), width, np.maximum)
    anchors = h[h == around]
    doubled = anchors[1:][anchors[1:] == anchors[:-1]]
    twice = np.isin(least[first], doubled) if len(doubled) else np.zeros(len(first), bool)
    return (least[first].view(np.int64), first.astype(np.int32),
            np.append(first[1:], len(least)).astype(np.int32) + LENGTH - 1, twice)


@arrow_udf(ArrayType(StructType([StructField("hash", LongType()), StructField("weight", IntegerType())])))
def _hashes(texts: pa.Array) -> pa.Array:
    found = [stretches(np.frombuffer(t.as_buffer(), np.uint8)) for t in texts]
    offsets = np.cumsum([0, *(len(f[0]) for f in found)])
    h, _, _, twice = (np.concatenate(x) for x in zip(*found))
    weight = twice.astype(np.int32) + np.int32(1)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([h, weight], ["hash", "weight"]))


def _repeated_stretches(filter_: np.ndarray):
    """The stretches of a text whose hash passes the filter, with their bytes."""
    bits = np.uint64(len(filter_) * 8 - 1)

    @arrow_udf(ArrayType(StructType([StructField("hash", LongType()), StructField("start", IntegerType()),
                                     StructField("twice", BooleanType()), StructField("piece", BinaryType())])))
    def run(texts: pa.Array) -> pa.Array:
        hashes, starts, doubled, pieces, offsets = [], [], [], [], [0]
        for t in texts:
            text = t.as_buffer().to_pybytes()
            h, start, end, twice = stretches(np.frombuffer(text, np.uint8))
            bit = h.view(np.uint64) & bits
            kept = np.flatnonzero(filter_[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            hashes.append(h[kept])
            starts.append(start[kept])
            doubled.append(twice[kept])
            pieces += [text[a:b] for a, b in zip(start[kept].tolist(), end[kept].tolist())]
            offsets.append(offsets[-1] + len(kept))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [np.concatenate(hashes), np.concatenate(starts), pa.array(np.concatenate(doubled)), pa.array(pieces, pa.binary())],
            ["hash", "start", "twice", "piece"]))

    return run


def _hash_filter(repeated: DataFrame) -> np.ndarray:
    """A bitmap of ``repeated.hash`` by its lowest bits: of bounded size, and at worst it lets too much pass."""
    wanted = max(1, repeated.count() * FILTER_BITS_EACH)
    bits = min(MAX_FILTER_BITS, max(MIN_FILTER_BITS, wanted.bit_length()))
    low = F.col("hash").bitwiseAND((1 << bits) - 1)
    parts = repeated.select(low.alias("low")).groupBy(F.floor(F.col("low") / 32768).alias("part")) \
        .agg(F.bitmap_construct_agg(F.col("low") % 32768).alias("bits"))
    table = np.zeros(1 << (bits - 3), np.uint8)
    for row in parts.toLocalIterator():
        table[row["part"] * 4096:(row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return table


def later_strings(pieces: list[tuple[int, int, bytes]]) -> list[list[tuple[int, int]]]:
    """For each ``(document, start, text)``, the spans covered by strings that also start earlier.

    Only the given pieces count. Equal strings follow each other in suffix order.
    """
    text = BORDER.join(p[2] for p in pieces)
    piece_of = np.repeat(np.arange(len(pieces)), [len(p[2]) + 1 for p in pieces]).tolist()
    begins = np.cumsum([0, *(len(p[2]) + 1 for p in pieces)]).tolist()
    last, same, late = None, [], []

    def settle() -> None:
        if len(same) > 1:
            same.sort(key=lambda i: (pieces[piece_of[i]][0], pieces[piece_of[i]][1] + i - begins[piece_of[i]]))
            late.extend(same[1:])

    for i in suffix_array(text):
        if i + LENGTH < begins[piece_of[i] + 1]:
            string = text[i:i + LENGTH]
            if string != last:
                settle()
                last, same = string, []
            same.append(i)
    settle()
    spans: list[list[tuple[int, int]]] = [[] for _ in pieces]
    for i in sorted(late):
        own, at = spans[piece_of[i]], i - begins[piece_of[i]]
        if own and own[-1][1] >= at:
            own[-1] = own[-1][0], at + LENGTH
        else:
            own.append((at, at + LENGTH))
    return spans


def _common(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def _reach(sides: list[bytes]) -> list[int]:
    """How far each string agrees with any other of the list."""
    order, far = sorted(range(len(sides)), key=sides.__getitem__), [0] * len(sides)
    for a, b in zip(order, order[1:]):
        same = _common(sides[a], sides[b])
        far[a], far[b] = max(far[a], same), max(far[b], same)
    return far


def shared_parts(texts: list[bytes]) -> list[tuple[int, int]]:
    """The part of each text around the group's anchor that can agree with another text.

    Beyond the longest agreement to the left and to the right of the anchor a
    text stands alone, so no repeated string reaches there.
    """
    at = int(_anchor_hashes(np.frombuffer(texts[0], np.uint8)).argmin())
    anchors = [t.find(texts[0][at:at + ANCHOR]) for t in texts]
    if min(anchors) < 0:
        return [(0, len(t)) for t in texts]
    left = _reach([t[:k][::-1] for t, k in zip(texts, anchors)])
    right = _reach([t[k:] for t, k in zip(texts, anchors)])
    return [(k - a, k + b) for k, a, b in zip(anchors, left, right)]


def _order_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by hash. Those of one hash stay together in one suffix array."""
    # Rows already settled, with their spans; pieces still to be ordered, with where each was cut from.
    settled: list[tuple[int, int, list]] = []
    pieces: list[tuple[int, int, bytes]] = []
    cut_from: list[tuple[int, int, int]] = []

    def add(group: list[tuple]) -> None:
        if any(r[4] for r in group):
            parts = [(0, len(r[3])) for r in group]
        elif len(group) > 1:
            parts = shared_parts([r[3] for r in group])
        else:
            return
        firsts: dict[bytes, tuple] = {}
        for row, (a, b) in sorted(zip(group, parts), key=lambda x: (x[0][1], x[0][2] + x[1][0])):
            if b - a >= LENGTH:
                text = row[3][a:b]
                if text in firsts:
                    settled.append((row[1], row[2], [(a, b)]))
                else:
                    firsts[text] = row, a
        if len(firsts) > 1 or any(r[4] for r in group):
            for text, (row, a) in firsts.items():
                pieces.append((row[1], row[2] + a, text))
                cut_from.append((row[1], row[2], a))

    def solved() -> pa.RecordBatch:
        found = later_strings(pieces) if pieces else []
        rows = settled + [(i, start, [(a + cut, b + cut) for a, b in s]) for (i, start, cut), s in zip(cut_from, found)]
        spans = pa.array([[{"start": r[1] + a, "end": r[1] + b} for a, b in r[2]] for r in rows],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        for done in (settled, pieces, cut_from):
            done.clear()
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), spans], ["id", "late"])

    group: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("hash", "id", "start", "piece", "twice"))):
            if group and group[0][0] != row[0]:
                add(group)
                group = []
                if len(pieces) * LENGTH > SUFFIX_TEXT or len(settled) > SUFFIX_TEXT:
                    yield solved()
            group.append(row)
    if group:
        add(group)
    yield solved()


@arrow_udf(StructType([StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", BinaryType())]))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans.to_pylist()):
        data, at, kept, runs = text.as_buffer().to_pybytes(), 0, [], 0
        end = -1
        for span in sorted((s["start"], s["end"]) for s in found or ()):
            if span[0] > end:
                runs += 1
                kept.append(data[at:span[0]])
            end = at = max(end, span[1])
        kept.append(data[at:])
        rest = b"".join(kept)
        out.append({"n_removed": len(data) - len(rest), "n_spans": runs, "kept": rest})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def _late_string_by_string(stretches_: DataFrame) -> DataFrame:
    """Spans of the strings that occur earlier in other stretches or the same one: ``id, late``.

    Every string is filed by its own content, and the first of equal ones is
    found before the shuffle as far as possible. So no task takes a whole hash.
    """
    each = F.transform(F.sequence(F.lit(1), F.octet_length("piece") - (LENGTH - 1)),
                       lambda k: F.xxhash64(F.substring("piece", k, F.lit(LENGTH))))
    strings = stretches_.select("hash", "id", "start", F.posexplode(each).alias("at", "string")) \
        .select("hash", "string", "id", (F.col("start") + F.col("at")).alias("start"))
    firsts = stored(strings.groupBy("hash", "string").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("hash", "string", "first"), "crowded-strings")
    span = F.struct("start", (F.col("start") + LENGTH).alias("end"))
    return strings.join(firsts, ["hash", "string"]).where(F.struct("id", "start") != F.col("first")) \
        .select("id", F.array(span).alias("late"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Bytes of each text covered by strings that occur earlier: ``id, spans``. Texts without any have no row.

    ``texts`` has ``id`` (unique) and ``text`` (binary). Earlier means a smaller
    id, or the same text further left. Spans may overlap.
    """
    counted = texts.select(F.explode(_hashes("text")).alias("s")).groupBy("s.hash").agg(F.sum("s.weight").alias("n"))
    repeated = stored(counted.where("n > 1").select("hash"), "repeated-hashes")
    found = stored(texts.select("id", F.inline(_repeated_stretches(_hash_filter(repeated))("text")))
                   .withColumn("content", F.xxhash64("piece")), "stretches")
    distinct = stored(found.groupBy("hash", "content").agg(
        F.min(F.struct("id", "start", "piece", "twice")).alias("first"), F.count("*").alias("copies"))
        .select("hash", "content", "first.*", "copies"), "distinct-stretches")
    crowded = stored(distinct.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_STRETCHES).select("hash"),
                     "crowded-hashes")
    # Stored by themselves: they are few, and each string of theirs is read twice.
    crowd = stored(distinct.join(crowded, "hash", "left_semi").select("hash", "id", "start", "piece"), "crowded-stretches")
    late = stored(distinct.join(crowded, "hash", "left_anti").repartition("hash").sortWithinPartitions("hash")
                  .mapInArrow(_order_suffixes, f"id long, late {SPANS}").where(F.size("late") > 0)
                  .unionByName(_late_string_by_string(crowd)), "late-strings")
    # All of a stretch is late unless it is the first of its content.
    firsts = distinct.where("copies > 1").select(
        "hash", "content", F.col("id").alias("first_id"), F.col("start").alias("first_start"))
    whole = F.array(F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    copied = found.select("hash", "content", "id", "start", F.octet_length("piece").alias("size")).join(firsts, ["hash", "content"]) \
        .where((F.col("id") != F.col("first_id")) | (F.col("start") != F.col("first_start"))).select("id", whole.alias("late"))
    return late.unionByName(copied).groupBy("id").agg(F.flatten(F.collect_list("late")).alias("spans"))


def without_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every text without the passages that occur earlier: ``id_col, n_bytes, n_removed, n_spans, kept``.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts
    earlier: in a text with a smaller id, or further left in the same text.
    Strings are judged on the input, and matches never run from one text into
    the next. ``kept`` holds the remaining bytes, ``n_spans`` counts the
    unbroken runs removed. Null counts as empty and a null id as the smallest.
    Every input row gives one row; those that share an id count in the order
    they are read. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("given_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("id", F.col("given_id")) if has_row_keys(texts, "given_id") else with_row_keys(texts, "given_id", "id")
    spans = stored(repeated_spans(texts), "repeated-spans")
    return texts.join(spans, "id", "left").withColumn("cut", _cut("text", "spans")).select(
        F.col("given_id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), "cut.*")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 100 bytes or more that all documents repeat, and a digest of what stays."""
    return without_repeats(documents(spark, data_dir), "doc_id", "text").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
