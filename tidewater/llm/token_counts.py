"""Token counts of whole texts by looking up the parts that a tokenizer splits them into.

Byte-level BPE first cuts a text into words, numbers, marks and spaces, and then
encodes each by itself. Most of a corpus are the same few parts, so a table
of the most frequent ones travels to every worker with the number of tokens of
each; other parts are encoded once per worker while its memory lasts. No part
ever moves between machines.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from tidewater.llm.tables import documents

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# Letters, digits and other characters that all versions of Unicode class alike; texts with others are encoded whole.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏͰ-ͳΑ-ΡΣ-ϵϷ-ҁҊ-ԧぁ-ゖァ-ヺ一-龥가-힣"
DIGITS = "0-9²³¹¼-¾"
SETTLED = re.compile(rf"[{LETTERS}{DIGITS}\t-\r\x20-\x84\x86-¿×÷‐-‧‰-⁞€、。]*")
# The split pattern of byte-level BPE for such texts.
PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^\s{LETTERS}{DIGITS}]+|\s+(?!\S)|\s+")
# Texts that the table of frequent parts is drawn from, and its length. Neither changes a count.
SAMPLE_ROWS = 2048
FREQUENT_PARTS = 1 << 15
PARTS_REMEMBERED = 1 << 18
LONG_PART = 64


class PartCounter:
    """Counts tokens with a table of frequent parts, a memory of others, and the tokenizer for the rest."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        self.definition, self.frequent = definition, frequent

    def __reduce__(self) -> tuple:
        return _in_this_process, (crc32(self.definition.encode()) ^ hash(len(self.frequent)), self.definition, self.frequent)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        made = Tokenizer.from_str(self.definition)
        made.no_truncation()
        made.no_padding()
        return made

    @cached_property
    def special(self) -> re.Pattern | None:
        """Texts that the tokenizer takes out before it splits."""
        texts = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        return re.compile("|".join(texts)) if texts else None

    @cached_property
    def known(self) -> dict[str, int]:
        return dict(self.frequent)

    def lengths(self, texts: list[str]) -> list[int]:
        """Tokens of each text, encoded as it is."""
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, by its parts where the split is certain."""
        if len(self.known) > PARTS_REMEMBERED + len(self.frequent):
            self.known = dict(self.frequent)
        apart = [bool(SETTLED.fullmatch(t)) and not (self.special and self.special.search(t)) for t in texts]
        split = [PARTS.findall(t) if a else [] for t, a in zip(texts, apart)]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        found = dict(zip(new, self.lengths(new)))
        self.known.update((p, n) for p, n in found.items() if len(p) <= LONG_PART)
        known = self.known if all(len(p) <= LONG_PART for p in new) else self.known | found
        totals = [sum(map(known.__getitem__, parts)) for parts in split]
        whole = [k for k, a in enumerate(apart) if not a]
        for k, n in zip(whole, self.lengths([texts[k] for k in whole])):
            totals[k] = n
        return totals


_counters: dict[int, PartCounter] = {}


def _in_this_process(digest: int, definition: str, frequent: dict[str, int]) -> PartCounter:
    """The process's own counter, which keeps what earlier tasks have encoded."""
    counter = _counters.get(digest)
    if counter is None or counter.definition != definition or counter.frequent != frequent:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _counters.clear()
        counter = _counters[digest] = PartCounter(definition, frequent)
    return counter


def _in_megabytes(texts: pa.Array) -> Iterator[list[str]]:
    """Slices of some megabytes, so that the parts of a batch needn't all be held at once."""
    at, held = 0, 0
    for k, text in enumerate(texts):
        held += len(text.as_buffer())
        if held > 1 << 22:
            yield texts.slice(at, k + 1 - at).to_pylist()
            at, held = k + 1, 0
    yield texts.slice(at).to_pylist()


def _frequent_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent short parts of one task's texts."""
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            seen.update(p for p in PARTS.findall(text) if len(p) <= LONG_PART)
    rows = seen.most_common(FREQUENT_PARTS)
    yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())],
                                     ["part", "n"])


def part_counter(texts: DataFrame, tokenizer_path: str, sample_rows: int = SAMPLE_ROWS) -> PartCounter:
    """A counter for the tokenizer at ``tokenizer_path`` with the frequent parts of ``texts.text``.

    They come from ``sample_rows`` texts at most, so the table stays small
    whatever the corpus. A poor sample costs time, never a wrong count.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        counter = PartCounter(file.read(), {})
    rows = texts.limit(sample_rows).mapInArrow(_frequent_parts, "part string, n long") \
        .groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(FREQUENT_PARTS).collect()
    parts = [r["part"] for r in rows]
    return PartCounter(counter.definition, dict(zip(parts, counter.lengths(parts))))


def token_count(text: Column, counter: PartCounter) -> Column:
    """Number of tokens of each text; null counts as empty."""

    @arrow_udf(LongType())
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(list(chain.from_iterable(map(counter.count, _in_megabytes(texts)))), pa.int64())

    return tokens(F.coalesce(text, F.lit("")))


def token_counts(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of every text: ``id_col, n_bytes, n_tokens, over_limit``, one row per input row.

    Tokens are those that the tokenizer gives for the whole text, without
    begin, end or padding. Null and empty texts have none; repeated rows are
    counted each for themselves; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counter = part_counter(docs.select(text.alias("text")), tokenizer_path)
    return docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                       token_count(F.col(text_col), counter).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every whole document with the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return token_counts(documents(spark, data_dir), "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
