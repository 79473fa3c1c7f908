"""Streams over several landed files must equal the batch result, survive a
stop and restart from their checkpoint, and make replays harmless."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tidewater.operators.windows import flatten_window
from tidewater.plans import clickstream, hot_items, user_loading, word_counts
from tidewater.schemas import TEXT_LINES, USER_INFO
from tidewater.sinks import jdbc
from tidewater.sinks.batches import latest_per_key, read_batches
from tidewater.streaming.snapshots import latest_commit, read_snapshot, snapshot_writer
from tests.oracle import assert_same_rows, duck


def land_in_pieces(src_file, folder, pieces):
    """Copy a table as ``pieces`` files named in landing order; returns their paths."""
    table = pq.read_table(src_file)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def landing(tmp_path):
    return tmp_path


def test_hot_items_stream_equals_batch_across_restart(spark, sf001, landing):
    staging = str(landing / "staging")
    parts = land_in_pieces(f"{sf001}/user_behavior.parquet", staging, 4)
    src = str(landing / "src")
    os.makedirs(src)
    out, ck = str(landing / "ranking"), str(landing / "ck")
    for p in parts[:2]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    hot_items.start_hot_items_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    for p in parts[2:]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    hot_items.start_hot_items_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    hot_items.drain_hot_items(spark, ck, out)
    streamed = read_batches(spark, out).drop("batch_id")
    assert rows(streamed) == rows(hot_items.hot_items_top3(spark, sf001))
    per_window = streamed.groupBy("window_end", "rank").count().where("count > 1")
    assert per_window.count() == 0


def test_user_upsert_stream_batches_and_replay(spark, sf001, landing):
    src = str(landing / "changes")
    land_in_pieces(f"{sf001}/user_changes.parquet", src, 3)
    snaps, ck = str(landing / "snapshots"), str(landing / "ck")
    users = user_loading.read_users(spark, sf001)
    user_loading.start_upsert_stream(spark, src, users, snaps, ck, max_files_per_trigger=1).awaitTermination()
    final = rows(read_snapshot(spark, snaps))
    assert final == rows(user_loading.user_partial_upsert(spark, sf001))
    # Replaying the last batch rebuilds the same snapshot from the one before it.
    from tidewater.streaming.snapshots import latest_version, snapshot_writer
    last = latest_version(spark, snaps)
    batch = spark.read.parquet(os.path.join(src, sorted(os.listdir(src))[-1]))

    def merge(prev, b):
        return user_loading.partial_upsert(prev, user_loading.conformed(b).drop("bad_columns"), ["userid"], "seq")
    snapshot_writer(snaps, merge, lambda: users)(batch, last)
    assert rows(read_snapshot(spark, snaps)) == final


def test_streaming_word_count_resumes_without_recounting(spark, sf001, landing):
    src = str(landing / "lines")
    parts = land_in_pieces(f"{sf001}/text_lines.parquet", str(landing / "staging"), 3)
    os.makedirs(src)
    updates, lines, ck = str(landing / "u"), str(landing / "l"), str(landing / "ck")
    os.rename(parts[0], os.path.join(src, "a.parquet"))
    word_counts.start_streaming_word_count(spark, src, updates, lines, ck).awaitTermination()
    for i, p in enumerate(parts[1:]):
        os.rename(p, os.path.join(src, f"b{i}.parquet"))
    word_counts.start_streaming_word_count(spark, src, updates, lines, ck).awaitTermination()
    final = latest_per_key(read_batches(spark, updates), ["word"])
    batch = word_counts.word_count(spark.read.schema(TEXT_LINES).parquet(src),
                                   word_counts.word_tokens("value"))
    assert rows(final.select("word", "count")) == rows(batch)
    assert final.where(F.col("line") != F.concat(F.lit("("), "word", F.lit(","), F.col("count").cast("string"),
                                                 F.lit(")"))).count() == 0
    text = spark.read.text(lines)
    assert text.where(~F.col("value").rlike(r"^\(.*,[0-9]+\)$")).count() == 0


def test_arrival_windows_emit_each_window_once(spark, sf001, landing):
    src = str(landing / "lines")
    land_in_pieces(f"{sf001}/text_lines.parquet", src, 3)
    out, ck = str(landing / "out"), str(landing / "ck")
    word_counts.start_arrival_window_counts(spark, src, "spaces", "10 seconds", out, ck).awaitTermination()
    word_counts.drain_window_counts(spark, ck, out)
    got = read_batches(spark, out)
    assert got.groupBy("window_start", "word").count().where("count > 1").count() == 0
    lines = spark.read.schema(TEXT_LINES).parquet(src)
    want = word_counts.arrival_window_counts(lines, word_counts.space_tokens("value"), "10 seconds")
    want = want.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       "word", "count")
    assert rows(got.drop("batch_id")) == rows(want)


@pytest.mark.parametrize("allowance, complete", [("1 second", False), ("30 days", True)])
def test_arrival_windows_over_batches_out_of_order(spark, sf001, landing, allowance, complete):
    src, out, ck = str(landing / "lines"), str(landing / "out"), str(landing / "ck")
    paths = land_in_pieces(f"{sf001}/text_lines.parquet", src, 4)
    for landed, i in enumerate([1, 0, 2, 3]):
        os.utime(paths[i], (1_700_000_000 + landed, 1_700_000_000 + landed))
    word_counts.start_arrival_window_counts(spark, src, "spaces", "10 seconds", out, ck, allowance=allowance,
                                            max_files_per_trigger=1).awaitTermination()
    word_counts.drain_window_counts(spark, ck, out)
    got = read_batches(spark, out).drop("batch_id")
    assert got.groupBy("window_start", "word").count().where("count > 1").count() == 0
    late = read_batches(spark, f"{out}-late", TEXT_LINES).drop("batch_id")
    assert (late.count() == 0) == complete
    # What was counted and what was reported late make up the whole input.
    missed = flatten_window(word_counts.arrival_window_counts(late, word_counts.space_tokens("value"), "10 seconds"))
    both = got.unionByName(missed).groupBy("window_start", "window_end", "word").agg(F.sum("count"))
    lines = spark.read.schema(TEXT_LINES).parquet(src)
    assert rows(both) == rows(flatten_window(
        word_counts.arrival_window_counts(lines, word_counts.space_tokens("value"), "10 seconds")))


def test_event_stats_stream_matches_changelog_fold(spark, sf001, landing):
    src = str(landing / "news")
    land_in_pieces(f"{sf001}/news_messages.parquet", src, 3)
    out, ck = str(landing / "stats"), str(landing / "ck")
    clickstream.start_event_stats(spark, src, out, ck).awaitTermination()
    final = latest_per_key(read_batches(spark, out), ["event"])
    log = clickstream.clickstream_stats_changelog(spark, sf001)
    last_add = latest_by_seq(log.where("is_add"))
    assert rows(final.select("event", "max_userid", "event_count")) == rows(last_add)


def latest_by_seq(adds):
    from tidewater.operators.keyed import latest_by_key
    return latest_by_key(adds, ["event"], "seq", ["max_userid", "event_count"]).drop("seq")


def test_changelog_stream_continues_across_batches(spark, sf001, landing):
    src = str(landing / "news")
    land_in_pieces(f"{sf001}/news_messages.parquet", src, 3)
    changes, lines = str(landing / "changes"), str(landing / "lines")
    clickstream.start_stats_changelog_stream(spark, src, changes, lines, str(landing / "state"),
                                             str(landing / "ck"), max_files_per_trigger=1).awaitTermination()
    streamed = read_batches(spark, changes).drop("batch_id")
    assert rows(streamed) == rows(clickstream.clickstream_stats_changelog(spark, sf001))
    buckets = spark.read.parquet(lines).select("bucket").distinct().count()
    assert buckets == len([d for d in os.listdir(lines) if d.startswith("bucket=")]) > 1


def test_count_window_stream_continues_across_batches(spark, sf001, landing):
    src = str(landing / "lines")
    land_in_pieces(f"{sf001}/text_lines.parquet", src, 4)
    out = str(landing / "windows")
    word_counts.start_count_window_stream(spark, src, out, str(landing / "state"), str(landing / "ck"),
                                          max_files_per_trigger=1).awaitTermination()
    streamed = read_batches(spark, out).drop("batch_id")
    assert rows(streamed) == rows(word_counts.count_window_word_sum(spark, sf001))


def test_count_window_stream_rewrites_the_state_of_its_words_only(spark, landing):
    src, out, state, ck = (str(landing / name) for name in ("lines", "windows", "state", "ck"))
    columns = "line_id long, ingest_ts timestamp, doc string, line_no int, value string"
    held = []
    # Lines made up for the test: many words, then one of them again in a run of its own, then a line without any.
    for n, line in enumerate([" ".join(f"w{k}" for k in range(200)), "w7 w7 w7", "--"]):
        spark.createDataFrame([(n, None, "a", n, line)], columns).coalesce(1).write.mode("append").parquet(src)
        word_counts.start_count_window_stream(spark, src, out, state, ck, parts=8).awaitTermination()
        held.append(latest_commit(spark, state)[1])
    assert len(held[0]) == 8 and sum(held[0][p] != held[1][p] for p in held[0]) == 1 and held[2] == held[1]
    assert rows(read_batches(spark, out).drop("batch_id")) == Counter({("w7", 2, 2): 1, ("w7", 4, 4): 1})


def test_keyed_insert_stream_reports_and_matches_batch(spark, sf001, landing):
    src = str(landing / "changes")
    land_in_pieces(f"{sf001}/user_changes.parquet", src, 3)
    snaps, report = str(landing / "snaps"), str(landing / "report")
    user_loading.start_keyed_insert_stream(spark, src, user_loading.read_users(spark, sf001), snaps, report,
                                           str(landing / "ck"), trigger={"availableNow": True},
                                           max_files_per_trigger=1).awaitTermination()
    assert rows(read_snapshot(spark, snaps)) == rows(user_loading.user_keyed_insert(spark, sf001))
    totals = spark.read.parquet(report).agg(F.sum("rejected_inserts").alias("r"), F.sum("bad_cells").alias("b")).first()
    changes = user_loading.read_changes(spark, sf001)
    new_users = user_loading.user_keyed_insert(spark, sf001).count() - user_loading.read_users(spark, sf001).count()
    assert totals.r == changes.count() - new_users
    assert totals.b == user_loading.loader_coercion_report(spark, sf001).agg(F.sum("bad_cells")).first()[0]


def test_tally_stream_averages_and_quarantine(spark, landing):
    from tidewater.plans import tallies
    folder = landing / "lines"
    folder.mkdir()
    # 'word,count' lines made up for the test, one without a comma.
    (folder / "a.txt").write_text("nihao,1\nlisi,1\nnihao,3\nno comma here\nx,y,5\nb,\nb,-3\nb,1\n")
    (folder / "b.txt").write_text("c,1.5\nc,7\n")
    got = tallies.tally_average_from_lines(spark, str(folder), str(landing / "run"))
    assert {r.word: r["count"] for r in got.collect()} == {"nihao": 2, "lisi": 1, "x,y": 5, "b": -1, "c": 7}
    bad = read_batches(spark, str(landing / "run" / "quarantine")).collect()
    assert [r.value for r in bad] == ["no comma here"]


def test_event_time_sums_stream_equals_batch_when_nothing_is_late(spark, sf001, landing):
    src = str(landing / "news")
    land_in_pieces(f"{sf001}/news_messages.parquet", src, 3)
    out, ck = str(landing / "sums"), str(landing / "ck")
    clickstream.start_event_time_sums(spark, src, out, ck, allowed_lateness="30 days").awaitTermination()
    clickstream.drain_event_time_sums(spark, ck, out)
    streamed = read_batches(spark, out).drop("batch_id")
    assert rows(streamed) == rows(clickstream.news_event_tumbling_time_sums(spark, sf001))


def test_replayed_batches_of_a_stream_with_state_change_nothing(spark, sf001, landing):
    src, out = str(landing / "news"), str(landing / "sums")
    land_in_pieces(f"{sf001}/news_messages.parquet", src, 2)
    clickstream.start_event_time_sums(spark, src, out, str(landing / "first")).awaitTermination()
    before = rows(read_batches(spark, out))
    # Without its checkpoint the stream writes every batch again.
    clickstream.start_event_time_sums(spark, src, out, str(landing / "lost")).awaitTermination()
    assert before and rows(read_batches(spark, out)) == before


class LoadsOnly:
    """Stands in for a database connection: keeps the statements and knows which batches were noted as loaded."""

    def __init__(self):
        self.statements, self.loaded, self.open = [], set(), []

    def cursor(self):
        return self

    def execute(self, statement):
        self.open.append(statement)

    def fetchone(self):
        return [int(self.open.pop().split("batch_id = ")[1]) in self.loaded]

    def commit(self):
        self.loaded.add(int(self.open[0].split("VALUES (")[1].rstrip(")")))
        self.statements.append(self.open)
        self.open = []

    def rollback(self):
        self.open = []

    def close(self):
        assert not self.open


def test_user_load_replays_a_batch_whose_move_failed(spark, sf001, landing, monkeypatch):
    src, staged = str(landing / "changes"), str(landing / "staged")
    land_in_pieces(f"{sf001}/user_changes.parquet", src, 1)
    monkeypatch.setattr(jdbc, "append_table", lambda df, *_, **__: df.write.mode("append").parquet(staged))
    monkeypatch.setattr(user_loading, "target_schema", lambda *_: USER_INFO)
    database, execute = LoadsOnly(), LoadsOnly.execute

    def fails(self, statement):
        execute(self, statement)
        if statement.startswith("INSERT INTO users (userid"):
            raise ConnectionError("made up for the test")

    def load():
        user_loading.start_jdbc_load(spark, src, "jdbc:none", "users", {}, lambda: database, str(landing / "ck"),
                                     str(landing / "report"), trigger={"availableNow": True}).awaitTermination()
    monkeypatch.setattr(LoadsOnly, "execute", fails)
    with pytest.raises(StreamingQueryException):
        load()
    assert not database.statements
    monkeypatch.setattr(LoadsOnly, "execute", execute)
    load()
    moved = database.statements[0][1].split("load_attempt = '")[1][:32]
    kept = spark.read.parquet(staged).where(F.col("load_attempt") == moved)
    assert rows(kept.select("userid", "name", "age")) == rows(user_loading.user_jdbc_load_defaults(spark, sf001))
    assert database.statements[0] == [
        "INSERT INTO users_loads (batch_id) VALUES (0)",
        "INSERT INTO users (userid, name, age) SELECT userid, name, age FROM "
        f"(SELECT DISTINCT seq, userid, name, age FROM users_staged WHERE load_attempt = '{moved}') moved",
        f"DELETE FROM users_staged WHERE load_attempt = '{moved}'"]


def test_upsert_stream_reports_bad_cells(spark, sf001, landing):
    src, report = str(landing / "changes"), str(landing / "report")
    land_in_pieces(f"{sf001}/user_changes.parquet", src, 1)
    user_loading.start_upsert_stream(spark, src, user_loading.read_users(spark, sf001), str(landing / "snaps"),
                                     str(landing / "ck"), report=report).awaitTermination()
    assert rows(read_batches(spark, report).drop("batch_id")) == rows(user_loading.loader_coercion_report(spark, sf001))


def test_ascending_hot_items_whatever_the_batches(spark, sf001, landing):
    """Cut in order of arrival, with a stop in between, the feed gives the rows of the statement."""
    table = pq.read_table(f"{sf001}/behavior_feed.parquet").sort_by([("ingest_ts", "ascending"), ("arrival_id", "ascending")])
    pq.write_table(table, str(landing / "feed.parquet"))
    parts = land_in_pieces(str(landing / "feed.parquet"), str(landing / "staging"), 5)
    src, out, state, ck = (str(landing / name) for name in ("src", "ranking", "state", "ck"))
    os.makedirs(src)
    for some in (parts[:3], parts[3:]):
        for p in some:
            os.rename(p, os.path.join(src, os.path.basename(p)))
        hot_items.start_ascending_hot_items(spark, src, out, state, ck, max_files_per_trigger=1).awaitTermination()
    hot_items.drain_ascending_hot_items(spark, state, out)
    assert_same_rows(read_batches(spark, out).drop("batch_id"), duck(sf001), hot_items.HOT_ITEMS_ASCENDING_STREAM_SQL)


def test_hourly_archive_across_restart_and_session_zone(spark, sf001, landing):
    parts = land_in_pieces(f"{sf001}/news_messages.parquet", str(landing / "staging"), 3)
    src, events, bad, ck = (str(landing / name) for name in ("src", "events", "bad", "ck"))
    os.makedirs(src)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for some in (parts[:2], parts[2:]):
            for p in some:
                os.rename(p, os.path.join(src, os.path.basename(p)))
            clickstream.start_hourly_archive(spark, src, events, bad, ck, max_files_per_trigger=1).awaitTermination()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    archived = read_batches(spark, events).select(F.col("bucket").cast("string"), "offset", *clickstream.EVENT_COLUMNS)
    assert_same_rows(archived, duck(sf001), clickstream.CLICKSTREAM_HOURLY_ARCHIVE_SQL)
    reasons = rows(clickstream.news_quarantine(spark, sf001).select("offset", "reason"))
    assert rows(read_batches(spark, bad).select("offset", "reason")) == reasons and reasons


def test_keyed_table_rewrites_touched_parts_only(spark, landing):
    root = str(landing / "table")
    users = spark.range(100).select(F.col("id").cast("string").alias("userid"), F.lit(0).alias("n"))

    def merge(previous, batch):
        return previous.join(batch.select("userid"), "userid", "left_anti").unionByName(batch)

    write = snapshot_writer(root, merge, lambda: users, ["userid"], 8)
    one = spark.createDataFrame([("7", 1)], "userid string, n int")
    write(one, 0)
    first = latest_commit(spark, root)[1]
    write(one.withColumn("n", F.lit(2)), 70)
    write(one.withColumn("n", F.lit(3)), 70)
    version, second = latest_commit(spark, root, before=200)
    assert version == 70 and len(first) == 8 and sum(first[p] != second[p] for p in first) == 1
    assert latest_commit(spark, root, before=70)[0] == 0 and latest_commit(spark, root, before=0) is None
    assert rows(read_snapshot(spark, root)) == Counter({(str(k), 2 if k == 7 else 0): 1 for k in range(100)})
