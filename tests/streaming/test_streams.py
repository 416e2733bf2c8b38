"""Tests that each stream produces the same table regardless of batching, order or restarts."""

import json
import os
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallymill.functions.times import utc_hour_start
from tallymill.plans.cells.table import open_cell_table
from tallymill.plans.logs.activity import activities_of, extract_activity
from tallymill.plans.logs.export import RAW_LOG_CSV
from tallymill.plans.markets.duckdb_sql import OPTION_TOTALS
from tallymill.streaming import cells, logs, markets, walls
from tallymill.streaming.feed import Feed
from tests import awkward_tables
from tests.awkward_tables import NEW, OLD, log_line, log_record
from tests.support import assert_matches_sql, assert_same_rows, with_read_counter

ENTRY = (datetime(2024, 3, 1, 12, tzinfo=UTC), "hub-a", 1, "base", "login", "ann")


class CrashingFeed(Feed):
    """A feed that fails after writing a batch but before committing it to the checkpoint."""

    def consume(self, stream_df, batch_handler):
        def write_then_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("simulated crash")

        return super().consume(stream_df, write_then_crash)


@pytest.fixture
def deliver(table, tmp_path):
    """Return a function that streams half a table, crashes, adds the rest and restarts twice."""

    def run(table_name, start_query):
        rows = awkward_tables.TABLES[table_name]
        feed_dirs = str(tmp_path / "arrivals"), str(tmp_path / "checkpoint")
        table(table_name, rows[::2]).coalesce(1).write.parquet(feed_dirs[0])
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            start_query(CrashingFeed(*feed_dirs)).awaitTermination()
        table(table_name, rows[1::2]).repartition(2).write.parquet(
            feed_dirs[0], mode="append"
        )
        for _ in range(2):
            start_query(Feed(*feed_dirs, files_per_batch=1)).awaitTermination()

    return run


@pytest.fixture
def rules(table):
    return table("activity_rules", awkward_tables.RULES)


@pytest.fixture
def activity(table, rules):
    return extract_activity(table("hub_logs", awkward_tables.HUB_LOGS), rules)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_hourly_counts(spark, deliver, rules, activity, path):
    counts = replace(logs.hourly_counts_table(spark, path), compact_every=2)
    counts.replace(counts.read(), "empty_start")
    deliver("hub_logs", lambda feed: logs.track_hourly_counts(feed, rules, counts))
    expected = (
        activity.groupBy(utc_hour_start(F.col("timestamp")), "event_code")
        .count()
        .dropna()
    )
    assert_same_rows(counts.read(), expected)
    assert counts.superseded_folders()


def test_option_totals(spark, deliver, awkward_dir, path):
    totals = markets.option_totals_table(spark, path)
    deliver("option_quotes", partial(markets.track_option_totals, table=totals))
    assert_matches_sql(totals.read(), awkward_dir, OPTION_TOTALS)


def test_puts_are_upserted_into_existing_table(spark, deliver, table, path):
    cell_table = open_cell_table(spark, path)
    initial_rows = [("9", "ip", "", "zz", None), ("9", "city", "", "Kept", None)]
    cell_table.replace(table("cell_puts", initial_rows), "load")
    deliver("cell_puts", partial(cells.apply_puts, table=cell_table))
    assert_same_rows(
        cell_table.read().filter("row_key = '9'"),
        [("9", "ip", "", "b", 5), ("9", "regname", "", "", -1), initial_rows[1]],
    )


def test_all_post_fields_come_from_latest_snapshot(spark, deliver, path):
    posts = walls.posts_table(spark, path)
    deliver("wall_dumps", partial(walls.track_posts, table=posts))
    current_df = walls.current_posts(posts)
    assert_same_rows(
        current_df.select("post_id"), [(post_id,) for post_id in range(1, 11)]
    )
    assert_same_rows(
        current_df.filter("post_id <= 2").select("post_id", "snapshot", "likes"),
        [(1, NEW, 9), (2, OLD, 1)],
    )


def test_crawled_files_are_keyed_by_path_regardless_of_age(spark, path, tmp_path):
    posts = walls.posts_table(spark, path)
    feed = Feed(str(tmp_path / "crawls"), str(tmp_path / "checkpoint"), "json")
    for snapshot, post_ids, file_times in (
        (NEW, [1], None),
        (OLD, [1, 2], (86400, 86400)),
    ):
        file = tmp_path / "crawls" / f"a b-{snapshot}" / "wall.json"
        file.parent.mkdir(parents=True)
        file.write_text(json.dumps({"items": list(map(awkward_tables.post, post_ids))}))
        os.utime(file, file_times)
        walls.track_posts(feed, posts).awaitTermination()
    assert_same_rows(posts.read().select("post_id", "snapshot"), [(1, NEW), (2, OLD)])


def test_processed_files_are_archived(spark, table, setting, path, tmp_path):
    setting("spark.sql.streaming.fileSource.cleaner.numThreads", "0")
    source = tmp_path / "arrivals"
    archive = tmp_path / "archive"
    puts = [(str(key), "city", "", "Town", key) for key in range(3)]
    for put in puts:
        table("cell_puts", [put]).coalesce(1).write.parquet(str(source), mode="append")
    feed = Feed(
        str(source), str(tmp_path / "progress"), files_per_batch=1, archive=str(archive)
    )
    cell_table = open_cell_table(spark, path)
    for _ in range(2):
        cells.apply_puts(feed, cell_table).awaitTermination()
    assert_same_rows(cell_table.read(), puts)
    # Spark archives a batch's files when the next batch starts.
    pending, archived = (
        len(list(folder.rglob("part-*.parquet"))) for folder in (source, archive)
    )
    assert pending <= 1 and pending + archived == len(puts)


def test_interval_feeds_add_to_same_table_and_stay_active(
    spark, table, rules, path, tmp_path
):
    counts = logs.hourly_counts_table(spark, path)
    for name in ("first", "second"):
        RAW_LOG_CSV.write(
            table("hub_logs", awkward_tables.HUB_LOGS[:3]), str(tmp_path / name)
        )
        feed_dirs = str(tmp_path / name), str(tmp_path / f"{name}_checkpoint")
        feed = Feed(
            *feed_dirs, "csv", RAW_LOG_CSV.read_options(), interval="100 milliseconds"
        )
        query = logs.track_hourly_counts(feed, rules, counts)
        query.processAllAvailable()
        assert query.isActive
        query.stop()
    assert_same_rows(counts.read().select("event_code", "events"), [(757, 6)])


@pytest.fixture
def ingest(table, rules, path, tmp_path):
    """Return a function that ingests synthetic raw records as a new micro-batch."""
    feed = Feed(str(tmp_path / "arrivals"), str(tmp_path / "checkpoint"))

    def run(records):
        table("hub_logs", records).coalesce(1).write.parquet(feed.folder, mode="append")
        logs.ingest_logs(
            feed, rules, path, str(tmp_path / "quarantine")
        ).awaitTermination()

    return run


def test_large_batch_activities_are_read_once(
    spark, ingest, path, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    read_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        logs,
        "activities_of",
        lambda lines: with_read_counter(activities_of(lines), read_counter),
    )
    for logins in (["ann"], ["ann", "bob"]):
        ingest([log_record(log_line(757, login)) for login in logins])
    assert_same_rows(logs.read_logs(spark, path).select("login"), [("ann",), ("bob",)])
    assert read_counter.value == 3


def test_ingest_handles_empty_undated_and_duplicate_batches(
    spark, ingest, path, tmp_path
):
    invalid_records = [
        log_record(None, pod=None),
        log_record(log_line(9999, "no rule")),
    ]
    undated_records = [log_record(log_line(757, "ann", at="no time"), pod=None)]
    for records in ([], invalid_records):
        ingest(records)
    assert not os.path.exists(path)
    for records in (undated_records * 2, undated_records + invalid_records):
        ingest(records)
    assert_same_rows(
        logs.read_logs(spark, path), [(None, None, 757, "base", "signed in", "ann")]
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 2 * len(
        invalid_records
    )
