"""Ranked lexical search with the best position algorithm.

Documents are dealt into parts of bounded size. Each part keeps a list for every
term that is asked for: its documents in order of the score the term gives
them. A query reads its lists from the top and looks up every document it meets
in all the others. What has been seen without a gap from the top of a list
bounds the score of any document not seen yet, and the query ends as soon as
that bound is below its last place.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import documents, stored

# A term is a run of ASCII letters, digits and any other characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOP = 20
PART_ROWS = 8192
QUERY_BLOCK = 256
# Places read from every list before the bound is worked out for the first time; doubled each time.
FIRST_DEPTH = 16
# Scale of a term's score and the weight of a document's length in it, in percent.
SCALE, LENGTH_SHARE = 1_000_000_000, 25

PART = "ids binary, terms binary, starts binary, docs binary, impacts binary, places binary"
_TYPES = {"ids": np.int64, "terms": np.int64, "starts": np.int64, "docs": np.int32, "impacts": np.int64, "places": np.int32}


def terms(text: Column) -> Column:
    """All terms of a text in order, with only A-Z in lower case; null has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(TERM), F.lit(0))


def build_part(ids: np.ndarray, rows: np.ndarray, term: np.ndarray, impact: np.ndarray) -> dict[str, np.ndarray]:
    """Impact lists of one part, from one entry per document and term.

    ``rows`` tells apart documents that share an id. Each list is kept in order
    of document, for look-ups, with the place of every entry in order of impact.
    """
    _, first, doc = np.unique(np.rec.fromarrays([ids, rows]), return_index=True, return_inverse=True)
    order = np.lexsort((doc, term))
    term, doc, impact, names = term[order], doc[order], impact[order], ids[first]
    known, starts = np.unique(term, return_index=True)
    starts = np.append(starts, len(term))
    ranked = np.lexsort((doc, -impact, term))
    places = np.empty(len(term), np.int64)
    places[ranked] = np.arange(len(term))
    places -= np.repeat(starts[:-1], np.diff(starts))
    return {"ids": names, "terms": known, "starts": starts, "docs": doc, "impacts": impact, "places": places}


def search_part(part: dict[str, np.ndarray], asked: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of the ``k`` best documents of a part for one query, and how many entries were read.

    Ties go to the smaller id. Only documents with a score above 0 are returned.
    """
    at = np.searchsorted(part["terms"], asked)
    held = at < len(part["terms"])
    held[held] = part["terms"][at[held]] == asked[held]
    lists = []
    for t, times in zip(at[held], repeats[held]):
        span = slice(part["starts"][t], part["starts"][t + 1])
        docs, places = part["docs"][span], part["places"][span]
        by_place = np.empty(len(docs), np.int64)
        by_place[places] = np.arange(len(docs))
        impacts = part["impacts"][span] * times
        lists.append((docs, places, impacts, docs[by_place], np.append(impacts[by_place], 0), np.zeros(len(docs) + 1, bool)))
    scores, met = np.zeros(len(part["ids"]), np.int64), np.zeros(len(part["ids"]), bool)
    best, depth, step, read = np.zeros(len(lists), np.int64), 0, FIRST_DEPTH, 0
    while lists:
        fresh = np.zeros(len(met), bool)
        for _, _, _, ranked, _, _ in lists:
            fresh[ranked[depth:depth + step]] = True
        fresh &= ~met
        met |= fresh
        new = np.flatnonzero(fresh)
        bound = 0
        for n, (docs, places, impacts, _, falling, seen) in enumerate(lists):
            # Direct access to the list: few documents are searched for, many are picked from the whole list.
            if len(new) * 8 < len(docs):
                slot = np.minimum(np.searchsorted(docs, new), len(docs) - 1)
                slot = slot[docs[slot] == new]
            else:
                slot = np.flatnonzero(fresh[docs])
            scores[docs[slot]] += impacts[slot]
            seen[places[slot]] = True
            read += len(slot)
            # The first place not seen yet; the last flag is never set.
            best[n] += int(seen[best[n]:].argmin())
            bound += int(falling[best[n]])
        depth, step = depth + step, step * 2
        kth = np.partition(scores, -k)[-k] if len(scores) >= k else 0
        # A document not seen yet might tie with the last place and have a smaller id.
        if bound == 0 or bound < kth:
            break
    found = np.flatnonzero(scores > 0)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    found = found[np.lexsort((found, -scores[found]))][:k]
    return part["ids"][found], scores[found], read


def _part_of(group: pa.Table) -> pa.Table:
    part = build_part(*(group[c].to_numpy().astype(np.int64) for c in ("id", "row", "term", "impact")))
    return pa.table({name: pa.array([np.ascontiguousarray(part[name], kind).tobytes()], pa.binary()) for name, kind in _TYPES.items()})


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                part = {name: np.frombuffer(batch.column(name)[at].as_buffer(), kind) for name, kind in _TYPES.items()}
                out = []
                for query in batch.column("queries")[at].as_py():
                    ids, scores, _ = search_part(part, np.array(query["terms"], np.int64), np.array(query["repeats"], np.int64), k)
                    out.append((np.full(len(ids), query["query"]), ids, scores))
                columns = [np.concatenate(c) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "id", "score"])

    return run


def ranked_search(docs: DataFrame, id_col: str, text_col: str, queries: DataFrame, query_text: str, k: int = TOP,
                  part_rows: int = PART_ROWS) -> DataFrame:
    """The ``k`` best documents for every query: the query's columns, ``rank``, ``id_col`` and ``score``.

    A term weighs more the fewer documents hold it, and counts less with each
    repeat and in long documents. Statistics cover all documents. Ties go to the
    smaller id. Documents that share an id take part each for themselves; a null
    id counts as the smallest. Null and empty texts have no terms; queries
    without a match, and an empty table, give no rows.
    """
    least = -(1 << 63)
    asked = stored(queries.select(F.struct("*").alias("row"), terms(F.col(query_text)).alias("terms"))
                   .withColumn("query", F.monotonically_increasing_id()), "queries")
    # The empty term stands for the document itself and carries its length.
    wanted = stored(asked.select(F.explode("terms").alias("word")).distinct().unionByName(
        asked.sparkSession.range(1).select(F.lit("").alias("word"))), "query-terms")
    words = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(least)).alias("id"), terms(F.col(text_col)).alias("terms")) \
        .where(F.size("terms") > 0).withColumn("row", F.monotonically_increasing_id())
    entries = stored(words.select("id", "row", F.size("terms").cast("long").alias("n"),
                                  F.explode(F.array_append("terms", F.lit(""))).alias("word"))
                     .join(wanted, "word").groupBy("id", "row", "n", "word").agg(F.count("*").alias("tf")), "term-entries")
    size = entries.where("word = ''").agg(F.count("*").alias("all_docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("all_terms")).first()
    if not size.all_docs:
        return _named(asked, asked.sparkSession.createDataFrame([], "query long, id long, score long"), id_col, least, k)
    weights = stored(entries.where("word != ''").groupBy("word").agg(F.count("*").alias("df")).select(
        "word", F.floor(1000 * F.log((2.0 * size.all_docs + 2) / (2.0 * F.col("df") + 1))).alias("weight")), "term-weights")
    # Terms become numbers by their rank among those asked for, so no two share one.
    numbers = stored(weights.withColumn("term", F.monotonically_increasing_id()), "term-numbers")
    length = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {size.all_docs}L) div {size.all_terms}L")
    impact = F.expr(f"weight * (({SCALE}L * tf) div (1000 * tf + 12 * length))")
    parts = max(1, ceil(size.all_docs / part_rows))
    index = stored(entries.join(numbers, "word").withColumn("length", length)
                   .select("id", "row", "term", impact.alias("impact"), F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"))
                   .groupBy("part").applyInArrow(_part_of, PART), "impact-lists")
    lists = asked.select("query", F.explode("terms").alias("word")).groupBy("query", "word").agg(F.count("*").alias("repeats")) \
        .join(numbers, "word").groupBy("query").agg(F.collect_list(F.struct("term", "repeats")).alias("t"))
    blocks = max(1, ceil(asked.count() / QUERY_BLOCK))
    grouped = stored(lists.groupBy(F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct(
        "query", F.col("t.term").alias("terms"), F.col("t.repeats").alias("repeats"))).alias("queries")), "query-blocks")
    # Every block of queries meets every part.
    met = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .repartition(parts * blocks).join(grouped, "block").drop("block")
    return _named(asked, met.mapInArrow(_search(k), "query long, id long, score long"), id_col, least, k)


def _named(asked: DataFrame, found: DataFrame, id_col: str, least: int, k: int) -> DataFrame:
    """The best of all parts, with the queries' own columns."""
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return asked.join(top, "query").select("row.*", "rank", F.when(F.col("id") != least, F.col("id")).alias(id_col), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for the text of every benchmark item."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return ranked_search(documents(spark, data_dir), "doc_id", "text", items, "text").drop("text")
