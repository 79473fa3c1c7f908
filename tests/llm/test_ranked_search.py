"""Ranked search against scoring every document. All texts are made up for the test."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.ranked_search import TERM, build_part, ranked_search, search_part


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, query, k):
    split = [(i, terms(t)) for i, t in docs]
    split = [(i, t) for i, t in split if t]
    n_docs, n_terms = len(split), sum(len(t) for _, t in split)
    out = []
    for i, words in split:
        m = 75 + 25 * len(words) * n_docs // n_terms
        score = 0
        for term in terms(query):
            df, tf = sum(term in t for _, t in split), words.count(term)
            if tf:
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
        if score > 0:
            out.append((-score, -1 if i is None else i, i))
    return [(i, -score) for score, _, i in sorted(out, key=lambda r: r[:2])[:k]]


def test_best_documents_equal_scoring_all(spark):
    rng = random.Random(5)
    words = ["Über", "über", "a", "B", "b1", "ÉTÉ", "x", "漢字", "rare", *[f"w{n}" for n in range(30)]]
    docs = [(n, " ".join(rng.choices(words, [60 // (k + 1) + 1 for k in range(len(words))], k=rng.randint(1, 40)))) for n in range(300)]
    docs += [(7, docs[7][1]), (8, "rare rare"), (None, "rare b1"), (400, None), (401, ""), (402, "-- ! \x00")]
    queries = [(1, "a b, B rare"), (2, "w1-w2 w3 w1"), (3, "nowhere"), (4, None), (5, "über 漢字")]
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, score int, term int")
    asked = spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id long, text string, query string")
    for part_rows in (40, 16384):
        rows = ranked_search(table, "doc_id", "text", asked, "text", 20, part_rows).collect()
        for item, text in queries:
            mine = sorted((r for r in rows if r.item_id == item), key=lambda r: r.rank)
            assert [(r.doc_id, r.score) for r in mine] == brute_force(docs, text, 20)
            assert [r.rank for r in mine] == list(range(1, len(mine) + 1))
    assert ranked_search(table.where("false"), "doc_id", "text", asked, "text").count() == 0
    assert ranked_search(table, "doc_id", "text", asked.where(F.lit(False)), "text").count() == 0


def test_search_stops_before_the_end_of_its_lists():
    """A few documents lead every list, so most entries need never be read."""
    docs = 5000
    ids = np.tile(np.arange(docs), 3)
    impact = np.where(ids < 30, 10_000 - ids, 100 + ids % 50)
    part = build_part(ids, ids, np.repeat([4, 5, 9], docs), impact)
    found, scores, read = search_part(part, np.array([4, 9, 77]), np.array([1, 2, 1]), 20)
    assert found.tolist() == list(range(20)) and scores[0] == 30_000
    assert read < docs // 10
