"""Physical-plan properties the jobs rely on for scale."""

import re

from pyspark.sql import functions as F

from tidewater.plans import clickstream, hot_items, user_loading, word_counts


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_columns_pushes_filter_and_limits_before_shuffle(spark, sf001):
    plan = plan_of(hot_items.hot_items_top3(spark, sf001))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_each_json_level_is_parsed_once(spark, sf001):
    plan = plan_of(clickstream.parse_news_events(spark, sf001))
    assert plan.count("from_json(") == 3
    assert "Python" not in plan


def test_no_python_in_batch_jobs(spark, sf001):
    for job in (clickstream.clickstream_stats_changelog, word_counts.word_running_history,
                word_counts.count_window_word_sum, user_loading.user_partial_upsert,
                hot_items.item_window_distinct_viewers_approx):
        assert "Python" not in plan_of(job(spark, sf001)), job.__name__


def test_copies_are_dropped_by_hash_aggregation(spark, sf001):
    plan = plan_of(clickstream.parse_news_events(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_count_window_numbers_rows_once(spark, sf001):
    initial = plan_of(word_counts.count_window_word_sum(spark, sf001)).split("== Initial Plan ==")[-1]
    # Running numbers take three shuffles and the window sums one more.
    assert initial.count("Exchange hashpartitioning") <= 5


def test_viewer_sketches_are_not_shuffled_per_window(spark, sf001):
    plan = plan_of(hot_items.item_window_distinct_viewers_approx(spark, sf001))
    assert "hashpartitioning(item_id" in plan and "hashpartitioning(window_start" not in plan


def test_hot_item_counts_are_not_broadcast(spark):
    # Spark takes these counts to be smaller than their bounds, as it may with a micro-batch.
    counts = spark.range(1).select(F.struct(F.timestamp_seconds("id").alias("start")).alias("window"),
                                   F.col("id").alias("item_id"), F.col("id").alias("n"))
    first = hot_items._recent_buckets(None, counts)
    for buckets in (first, hot_items._recent_buckets(first, counts)):
        plan = plan_of(buckets)
        assert "BroadcastNestedLoopJoin BuildRight" in plan and "BuildLeft" not in plan


def test_batch_ranking_neither_shuffles_nor_groups_the_windows_of_items(spark, sf001):
    for job in (hot_items.hot_items_top3, hot_items.item_window_view_counts):
        assert not re.search(r"(hashpartitioning\(|keys=\[)window_\w+#\d+L?, item_id", plan_of(job(spark, sf001))), job.__name__


def test_live_ranking_neither_shuffles_nor_groups_the_windows_of_items(spark):
    buckets = spark.range(10).select(F.col("id") * 300, F.col("id").alias("item_id"), F.lit(1).cast("long").alias("n"),
                                     F.lit(None).cast("long").alias("after"), F.lit(1 << 40).alias("upto")).toDF("bucket", "item_id", "n", "after", "upto")
    plan = plan_of(hot_items._windows_made_final(buckets))
    assert re.search(r"hashpartitioning\(item_id", plan)
    assert not re.search(r"(hashpartitioning\(|keys=\[)window_\w+#\d+L?, item_id", plan)
