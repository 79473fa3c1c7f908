"""The corpus pipeline: from raw documents to token ids, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exact_dedup import without_copies
from tidewater.llm.mixing import mix, word_count
from tidewater.llm.pieces import default_model, encoded
from tidewater.llm.simhash import without_near_duplicates
from tidewater.llm.tables import documents, stored
from tidewater.llm.toxicity import corpus_model, toxicity

SHINGLE_WORDS = 4
MAX_BITS = 4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't call toxic. It learns from the labels in ``sf_dir``."""
    return docs.where(toxicity(F.col("text"), corpus_model(spark, sf_dir)) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs, "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose four-word fingerprints chain within four bits."""
    return without_near_duplicates(docs, "doc_id", "text", SHINGLE_WORDS, MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target mix of sources takes them: a row for each copy."""
    taken = mix(docs, "doc_id", "source", word_count(F.col("text")))
    return taken.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as piece ids, checked by decoding: ``doc_id, ids, n_ids, exact``."""
    return encoded(docs, "doc_id", "text", default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each reads what the one before it wrote."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
