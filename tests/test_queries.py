"""Each job against a DuckDB statement of its result over the same tables."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tidewater.plans import ( hot_items
                             )


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


def test_arrival_order_drops_only_lose_views(spark, sf001):
    dropped = hot_items.views_kept_in_arrival_order(hot_items.arrival_order(
        spark.read.parquet(f"{sf001}/user_behavior.parquet")))
    full = hot_items.item_window_view_counts(spark, sf001)
    joined = full.join(dropped, ["window_start", "window_end", "item_id"], "left")
    assert joined.where(F.coalesce(dropped.view_count, F.lit(0)) > full.view_count).count() == 0
    assert dropped.join(full, ["window_start", "window_end", "item_id"], "left_anti").count() == 0
