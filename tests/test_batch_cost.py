"""Tests that a small micro-batch scans only a fraction of the historical data."""

import json
from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq
import pytest

from lapsewatch.queries import streams, streams_sql
from lapsewatch.sources.buckets import covering_range_filter
from tests.support import assert_matches_sql

FEEDS = {
    "stream_reminders": "job_queue",
    "stream_apply_verdicts": "email_verdicts",
    "stream_reliable_accounts": "payments",
    "stream_worker_sessions": "worker_logs",
}


@contextmanager
def event_log(spark, folder):
    """Capture the Spark event log for the duration of the ``with`` block."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield folder / "events"
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()


def rows_read_in_batches(log):
    events = [json.loads(line) for line in log.read_text().splitlines()]
    jobs = (event for event in events if event["Event"] == "SparkListenerJobStart")
    micro_batch_jobs = (
        job for job in jobs if "streaming.sql.batchId" in job["Properties"]
    )
    stages = {stage for job in micro_batch_jobs for stage in job["Stage IDs"]}
    tasks = (
        event
        for event in events
        if "Task Metrics" in event and event["Stage ID"] in stages
    )
    return sum(task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks)


@pytest.mark.parametrize("name", FEEDS)
def test_incremental_batch_scans_fraction_of_history(spark, large_dir, tmp_path, name):
    source_dir = tmp_path / f"{FEEDS[name]}.parquet"
    source_dir.mkdir()
    for table in ("subscribers", "accounts", "account_orders"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{large_dir}/{table}.parquet")
    rows = pq.read_table(f"{large_dir}/{source_dir.name}")
    job = partial(
        getattr(streams, name), spark, str(tmp_path), output=str(tmp_path / "output")
    )
    pq.write_table(rows[:-10], source_dir / "history.parquet")
    job()
    pq.write_table(rows[-10:], source_dir / "news.parquet")
    with event_log(spark, tmp_path / "log") as log:
        result = job()

    assert 10 <= rows_read_in_batches(log) < len(rows) / 5
    assert_matches_sql(
        result, str(tmp_path), getattr(streams_sql, f"{name.upper()}_SQL")
    )


@pytest.mark.parametrize("count", [0, 1, 10, 300])
def test_covering_range_filter_matches_all_values(spark, count):
    values = {n * n - 50 for n in range(count)}
    matched_ids = {
        row.id
        for row in spark.range(-60, 90_000)
        .filter(covering_range_filter("id", values))
        .collect()
    }
    assert matched_ids == values if count <= 10 else values < matched_ids
