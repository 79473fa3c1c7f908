"""Toxicity scores from a sparse logistic model over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from tidewater.llm.tables import documents

FEATURE_BITS = 20
# Labelled rows that a model is fitted on, at most.
TRAINING_ROWS = 16384
EPOCHS = 3
# Step size, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 3.0, 1.0, 5.0, 0.0
WORDS_REMEMBERED = 1 << 16
# Odd 64-bit constants, one for each place in a feature.
_WORD, _FIRST, _SECOND, _SKIP_FIRST, _SKIP_SECOND = (
    np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63))


class _WordHashes(dict):
    """Hash of each word, worked out once while the word is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = value = crc32(word.strip(b".,;:!?\"'()")) + 1
        return value


_hashes = _WordHashes()


def features(text: bytes) -> np.ndarray:
    """Hashed words, pairs of neighbours and pairs with one word between; repeats included."""
    words = text.lower().split()
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    both = np.concatenate([h * _WORD, h[:-1] * _FIRST + h[1:] * _SECOND, h[:-2] * _SKIP_FIRST + h[2:] * _SKIP_SECOND])
    return (both >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def fit(rows: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal logistic regression: features with a weight, and their weights.

    ``rows`` hold the distinct features of a text and its label. Every
    coordinate has a step size of its own, which shrinks with the squared
    gradients it has seen; those whose evidence stays within ``L1`` weigh
    nothing. The feature after the last stands for the constant.
    """
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    l1 = np.full(size, L1)
    l1[-1] = 0
    for _ in range(epochs):
        for found, label in rows:
            i = np.append(found, size - 1)
            w = _weights(z[i], n[i], l1[i])
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = np.sqrt(n[i] + gradient * gradient)
            z[i] += gradient - (grown - np.sqrt(n[i])) / ALPHA * w
            n[i] += gradient * gradient
    w = _weights(z, n, l1)
    kept = np.flatnonzero(w)
    return kept, w[kept]


def _weights(z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
    return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)


def score(text: bytes, table: np.ndarray) -> float:
    """Probability of the label for one text. ``table`` holds a weight for every feature, the constant last."""
    found = features(text)
    found = np.unique(found[table[found] != 0])
    return float(1 / (1 + np.exp(-np.clip(table[found].sum() + table[-1], -30, 30))))


@arrow_udf(ArrayType(IntegerType()))
def _distinct_features(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(features(t.as_buffer().to_pybytes())) for t in texts], pa.list_(pa.int32()))


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(np.array(f.values), y) for b in batches for f, y in zip(b.column("found"), b.column("label").to_pylist())]
    kept, weights = fit(rows) if rows else (np.empty(0, int), np.empty(0))
    yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int32()), pa.array(weights)], ["feature", "weight"])


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
          max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from at most ``max_rows`` labelled texts, drawn by a hash of their id.

    Texts become features where they lie; one task then fits the model on that
    bounded sample. Rows without a label are left out. Without any labelled
    text all weights are zero except the constant, which scores nothing as toxic.
    """
    drawn = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("draw")) \
        .orderBy("draw", "id", "label").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    # The sample's ids are bounded by max_rows.
    learned = texts.join(F.broadcast(drawn), "id").select("draw", "id", "label", _distinct_features("text").alias("found")) \
        .repartition(1).sortWithinPartitions("draw", "id", "label") \
        .mapInArrow(_fit_batches, "feature int, weight double").collect()
    table = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    table[-1] = 0 if learned else -30
    for row in learned:
        table[row["feature"]] = row["weight"]
    return table


def toxicity(text: Column, table: np.ndarray) -> Column:
    """Score of each text between 0 and 1; null counts as empty."""
    kept = np.flatnonzero(table)
    weights = table[kept]

    @arrow_udf(DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        full = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
        full[kept] = weights
        return pa.array([score(t.as_buffer().to_pybytes(), full) for t in texts], pa.float64())

    return scores(F.coalesce(text, F.lit("")).cast("binary"))


def held_out(id_col: str) -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def corpus_model(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Model of ``labels.toxic`` over the documents that aren't held out."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~held_out("doc_id"))
    return train(documents(spark, data_dir), labels, "doc_id", "text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every whole document: ``doc_id, held_out, score, predicted``."""
    table = corpus_model(spark, data_dir)
    return documents(spark, data_dir).select("doc_id", held_out("doc_id").alias("held_out"),
                                             toxicity(F.col("text"), table).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
