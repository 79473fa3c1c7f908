"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import documents, in_total_order, stored

SHARDS = 40
ROW_OVERHEAD = 16


def contiguous_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Cut ``rows``, taken in the order of ``order``, into ``shards`` contiguous shards.

    Adds ``shard`` (from 0) and ``slot`` (position within the shard, from 0).
    A row belongs to the shard in which the middle of its bytes falls when the
    total of ``size`` is cut into equal lengths, so each shard misses its
    target by less than its two outermost rows. Sizes must be positive; an
    empty table gives an empty result, and shards may stay empty when there
    are fewer rows than shards. Only the named columns are carried.
    """
    rows = rows.select(*dict.fromkeys([*order, size]))
    placed = in_total_order(rows, order, size)
    total = rows.agg(F.sum(size).alias("all_sizes"))
    middle = F.col("size_before") * 2 + F.col(size)
    shard = F.floor(middle.cast("decimal(38,0)") * shards / (F.col("all_sizes").cast("decimal(38,0)") * 2))
    # The total is a single row.
    cut = stored(placed.join(F.broadcast(total)).withColumn("shard", F.least(shard.cast("int"), F.lit(shards - 1)))
                 .drop("all_sizes", "size_before"), "shards")
    firsts = cut.groupBy("shard").agg(F.min("row_index").alias("first_index"))
    # One row per shard.
    return (cut.join(F.broadcast(firsts), "shard")
            .withColumn("slot", F.col("row_index") - F.col("first_index")).drop("row_index", "first_index"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, in the order of ``doc_id``.

    ``size`` is the UTF-8 length of the text plus 16 bytes for the row; a null
    text counts as empty. Equal ids are told apart by checksum and size.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = stored(documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    return contiguous_shards(sizes, ["doc_id", "text_crc32", "size"], "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
