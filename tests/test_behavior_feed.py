"""Abandoned carts against a plain reading of the rule, however the feed is cut into batches."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tidewater.plans.behavior_feed import OpenCarts, start_abandoned_carts
from tidewater.schemas import ABANDONED_CARTS
from tidewater.sinks.batches import read_batches

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
WAIT = dt.timedelta(milliseconds=5)


def feed(seed, size=120):
    """Records made up for the test: many share a moment, and gaps meet the wait exactly."""
    rng = random.Random(seed)
    ms, rows = 0, []
    for arrival_id in range(size):
        ms += rng.choice([0, 0, 1, 1, 2, 5])
        rows.append({"arrival_id": arrival_id, "ingest_ts": START + dt.timedelta(milliseconds=ms), "user_id": rng.randint(1, 2),
                     "item_id": rng.randint(1, 2), "category_id": None, "behavior": rng.choice(["cart", "cart", "buy", "pv", "Cart", None]),
                     "epoch_s": 0})
    return rows


def left_behind(rows):
    """Carts without a purchase in time, once a later record shows that the time is over."""
    def same(a, b):
        return (a["user_id"], a["item_id"]) == (b["user_id"], b["item_id"])
    return sorted(
        (c["arrival_id"], c["user_id"], c["item_id"], c["ingest_ts"]) for i, c in enumerate(rows)
        if c["behavior"] == "cart" and rows[-1]["ingest_ts"] > c["ingest_ts"] + WAIT
        and not any(b["behavior"] == "buy" and same(b, c) and b["ingest_ts"] <= c["ingest_ts"] + WAIT for b in rows[i + 1:]))


def land(rows, path, seed):
    """Write rows in an order that means nothing."""
    rows = random.Random(seed).sample(rows, len(rows))
    pq.write_table(pa.Table.from_pylist(rows, pa.schema([
        ("arrival_id", pa.int64()), ("ingest_ts", pa.timestamp("us", "UTC")), ("user_id", pa.int64()), ("item_id", pa.int64()),
        ("category_id", pa.int32()), ("behavior", pa.string()), ("epoch_s", pa.int64())])), path)


@pytest.mark.parametrize("seed, cuts", [(1, [120]), (2, [7, 50, 51, 120]), (3, [60, 61, 120])])
def test_abandoned_carts_over_any_cut_and_a_restart(spark, tmp_path, seed, cuts):
    rows, source = feed(seed), tmp_path / "feed"
    source.mkdir()
    begin = 0
    for n, end in enumerate(cuts):
        land(rows[begin:end], str(source / f"{n}.parquet"), seed)
        begin = end
        # Every run but the first resumes from the checkpoint.
        start_abandoned_carts(spark, str(source), str(tmp_path / "out"), str(tmp_path / "checkpoint"), WAIT).awaitTermination()
        got = read_batches(spark, str(tmp_path / "out"), ABANDONED_CARTS).drop("batch_id")
        assert sorted((r[0], r[1], r[2], r[3].replace(tzinfo=dt.timezone.utc)) for r in got.collect()) == left_behind(rows[:end])


class RecordedState:
    """Stands in for the state of one key and notes each use of it."""

    def __init__(self):
        self.carts, self.used = [], []

    def getListState(self, name, schema):
        return self

    def get(self):
        self.used.append("get")
        return iter(self.carts)

    def put(self, carts):
        self.used.append("put")
        self.carts = list(carts)

    def appendList(self, carts):
        self.used.append("append")
        self.carts += carts

    def clear(self):
        self.used.append("clear")
        self.carts = []

    def registerTimer(self, ms):
        self.used.append("timer")


def test_open_carts_use_the_state_only_where_it_changes():
    state, processor = RecordedState(), OpenCarts(5)
    processor.init(state)

    def used_by(*events):
        state.used = []
        processor.handleInputRows((1, 1), iter([Row(ms=ms, arrival_id=ms, bought=bought) for ms, bought in events]), None)
        return state.used

    assert used_by((1, True)) == ["get"]
    assert used_by((2, False), (3, False)) == ["append", "timer"]
    assert used_by((9, True)) == ["get"] and state.carts == [(2, 2), (3, 3)]
    assert used_by((8, True)) == ["get", "put", "timer"] and state.carts == [(2, 2)]
    assert used_by((7, True)) == ["get", "clear"] and state.carts == []
    assert used_by((20, False), (21, True)) == ["get"]
