"""Token counts against the tokenizer itself. All texts are made up for the test."""

import os
import random

from tokenizers import Tokenizer

from tidewater.llm import token_counts


def test_counts_equal_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "PARTS_REMEMBERED", 50)
    rng = random.Random(3)
    marks = ["a", "Z", "é", "ß", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "'ll", "!", "--", "12", "½", "日本", "ким", "한", " ", "\u0085",
             " ", "꟎", "😀", "<|endoftext|>", "\x00", "́", "word", "_"]
    texts = ["".join(rng.choices(marks, k=rng.randint(1, 60))) for _ in range(3000)]
    texts += [None, "", "x" * 5000, "same words here", "same words here", "one two " * 3000]
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = {r.doc_id: r for r in token_counts.token_counts(docs, "doc_id", "text", path).collect()}
    library = Tokenizer.from_file(path)
    for n, text in enumerate(texts):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[n].n_bytes, rows[n].n_tokens, rows[n].over_limit) == (len((text or "").encode()), want, want > 1024)
    assert token_counts.token_counts(docs.where("false"), "doc_id", "text", path).count() == 0
