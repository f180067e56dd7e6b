"""Test that streaming results are independent of arrival order, batching and restarts."""

import random

import pytest

from lapsewatch.plans.campaign import Campaign
from lapsewatch.queries import operations, streams, streams_sql
from lapsewatch.queries.operations_sql import DECODE_JOBS_SQL, REQUEUE_LOST_JOBS_SQL
from lapsewatch.services import Service, digest_accepts
from lapsewatch.sources import tables
from lapsewatch.sources.stores import UpsertTable
from lapsewatch.streaming.worker import QueueWorker
from tests.awkward_rows import TABLES
from tests.support import (
    SimulatedCrash,
    add_file,
    assert_matches_sql,
    to_multiset,
    run_sql,
    write_tables,
)

STREAM_SOURCE_TABLES = {
    "stream_reminders": [tables.JOB_QUEUE],
    "stream_counters": [tables.JOB_QUEUE],
    "stream_job_trail": [tables.JOB_QUEUE],
    "stream_validate_once": [tables.JOB_QUEUE],
    "stream_apply_verdicts": [tables.EMAIL_VERDICTS],
    "stream_delivery_windows": [tables.DELIVERY_RECEIPTS],
    "stream_match_receipts": [tables.JOB_QUEUE, tables.DELIVERY_RECEIPTS],
    "stream_worker_sessions": [tables.WORKER_LOGS],
    "stream_reliable_accounts": [tables.PAYMENTS],
}
PAID_VALIDATION_STREAMS = (
    "stream_reminders",
    "stream_counters",
    "stream_job_trail",
    "stream_validate_once",
)


def split_into_shuffled_batches(table):
    rows = random.Random(3).sample(TABLES[table], len(TABLES[table]))
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_results_match_sql_after_restarts_and_batch_replay(
    spark, tmp_path, calls, monkeypatch, name
):
    original_upsert = UpsertTable.upsert

    def crash_before_checkpoint(table, df, batch_id):
        original_upsert(table, df, batch_id)
        raise SimulatedCrash("stopped by the test")

    input_dir = tmp_path / "input"
    job = getattr(streams, name)
    data_dir = write_tables(
        input_dir,
        {t: rows for t, rows in TABLES.items() if t not in STREAM_SOURCE_TABLES[name]},
    )
    options = {"output": str(tmp_path / "output")}
    if name in PAID_VALIDATION_STREAMS:
        options["validator"] = calls.service(digest_accepts)

    for batch_index in range(3):
        for source_table in STREAM_SOURCE_TABLES[name]:
            add_file(
                input_dir,
                source_table,
                split_into_shuffled_batches(source_table)[batch_index],
            )
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="by the test"
            ):
                patch.setattr(UpsertTable, "upsert", crash_before_checkpoint)
                job(spark, data_dir, **options)
        else:
            expected_sql = getattr(streams_sql, f"{name.upper()}_SQL")
            assert_matches_sql(job(spark, data_dir, **options), data_dir, expected_sql)

    if name in PAID_VALIDATION_STREAMS:
        unchecked_rows = run_sql(data_dir, streams_sql.STREAM_VALIDATE_ONCE_SQL)
        assert sorted(calls.arguments()) == sorted(
            email for email, *_ in unchecked_rows
        )


def test_worker_records_each_job_exactly_once(tmp_path, awkward_dir, warehouse, calls):
    for rows in split_into_shuffled_batches(tables.JOB_QUEUE):
        queue = add_file(tmp_path, tables.JOB_QUEUE, rows)
    worker = QueueWorker(queue, Campaign(calls.service(digest_accepts)), warehouse)
    worker.work_off(files_per_batch=1)

    assert {row.batch for row in worker.outcomes.read().collect()} == {0, 1, 2}
    outcomes_sql = f"""
        SELECT job_no, NOT checked AS charged, if(checked, valid, md5(email) < '8') AS sendable
        FROM ({DECODE_JOBS_SQL}) WHERE NOT corrupt"""
    outcomes_df = worker.outcomes.read().filter("NOT corrupt")
    assert_matches_sql(
        outcomes_df.select("job_no", "charged", "sendable"), awkward_dir, outcomes_sql
    )
    corrupt_jobs_sql = f"""
        SELECT DISTINCT job_no, payload
        FROM ({DECODE_JOBS_SQL}) JOIN job_queue USING (job_no) WHERE corrupt"""
    assert_matches_sql(
        worker.quarantine.read().select("job_no", "payload"),
        awkward_dir,
        corrupt_jobs_sql,
    )


def unreachable(email):
    raise ConnectionError(email)


@pytest.mark.parametrize(
    "name", ["stream_reminders", "stream_counters", "stream_validate_once"]
)
def test_restart_retries_failed_validator_calls(
    spark, awkward_dir, warehouse, caplog, name
):
    job = getattr(streams, name)
    expected_sql = getattr(streams_sql, f"{name.upper()}_SQL")
    partial_df = job(
        spark, awkward_dir, validator=Service(unreachable), output=warehouse.root
    )
    assert (
        to_multiset(partial_df) != to_multiset(run_sql(awkward_dir, expected_sql))
        and "got no answer" in caplog.text
    )
    assert_matches_sql(
        job(spark, awkward_dir, output=warehouse.root), awkward_dir, expected_sql
    )


def test_job_trail_keeps_unvalidated_jobs_pending_for_retry(
    spark, awkward_dir, warehouse
):
    root = warehouse.root
    trail_sql = streams_sql.STREAM_JOB_TRAIL_SQL
    unchecked_jobs_sql = f"SELECT job_no FROM ({DECODE_JOBS_SQL}) WHERE NOT checked"
    partial_trail_sql = f"SELECT * FROM ({trail_sql}) WHERE seq = 1 OR job_no NOT IN ({unchecked_jobs_sql})"
    for _ in range(2):
        trail_df = streams.stream_job_trail(
            spark, awkward_dir, validator=Service(unreachable), output=root
        )
    assert_matches_sql(trail_df, awkward_dir, partial_trail_sql)
    assert_matches_sql(
        warehouse.retry_queue.read().select("job_no"), awkward_dir, unchecked_jobs_sql
    )
    progress_sql = f"""
        SELECT as_of, count(*) FILTER (seq = 1) AS jobs, count(*) FILTER (seq = 5) AS handled,
            jobs = handled AS finished FROM ({partial_trail_sql}) GROUP BY as_of"""
    assert_matches_sql(
        warehouse.queue_progress.read().drop("percent"), awkward_dir, progress_sql
    )

    streams.stream_reminders(spark, root, queue="retry_queue", output=root)
    timestamped_df = warehouse.job_trail.read().filter("logged_at IS NOT NULL")
    assert_matches_sql(timestamped_df.select(*trail_df.columns), awkward_dir, trail_sql)


def test_lost_jobs_are_requeued_once_and_can_be_processed(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        requeued_df = operations.requeue_lost_jobs(
            spark, awkward_dir, output=warehouse.root
        )
        assert_matches_sql(requeued_df, awkward_dir, REQUEUE_LOST_JOBS_SQL)
    root = warehouse.root
    totals_df = streams.stream_counters(spark, root, queue="retry_queue", output=root)
    assert to_multiset(totals_df.select("handled", "corrupt")) == to_multiset(
        [(requeued_df.count(), 0)]
    )


def test_stream_restores_session_config_and_stops_queries(spark, empty_dir):
    original_conf = spark.conf.getAll
    streams.stream_delivery_windows(spark, empty_dir)
    assert spark.conf.getAll == original_conf and spark.streams.active == []


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="delivery_receipts"):
        streams.stream_delivery_windows(spark, str(tmp_path))
