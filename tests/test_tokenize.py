import pytest
from pyspark.sql import functions as F

from tidewater.functions.tokenize import space_tokens, word_tokens

LINES = [
    ("Go, go!", ["go", "go"], ["Go,", "go!"]),
    ("a  b ", ["a", "b"], ["a", "", "b"]),
    (" a", ["a"], ["", "a"]),
    ("", [], [""]),
    (" ", [], []),
    ("Café déjà_vu", ["caf", "d", "j", "_vu"], ["Café", "déjà_vu"]),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("ÉCOLE straße 東京 don't", ["cole", "stra", "e", "don", "t"], ["ÉCOLE", "straße", "東京", "don't"]),
    ("  two  leading", ["two", "leading"], ["", "", "two", "", "leading"]),
    ("trailing   ", ["trailing"], ["trailing"]),
    ("x--y 42_z", ["x", "y", "42_z"], ["x--y", "42_z"]),
]


@pytest.fixture(scope="module")
def tokenized(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(LINES)], "i int, value string")
    rows = df.select("i", word_tokens("value").alias("w"), space_tokens("value").alias("s")).collect()
    return {r.i: r for r in rows}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_word_tokens(tokenized, i):
    assert tokenized[i].w == LINES[i][1]


@pytest.mark.parametrize("i", range(len(LINES)))
def test_space_tokens(tokenized, i):
    assert tokenized[i].s == LINES[i][2]


def test_unicode_lower_case_before_split(spark):
    row = spark.createDataFrame([("ÉCOLE",)], "value string").select(F.lower("value").alias("l")).first()
    assert row.l == "école"
