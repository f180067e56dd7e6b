"""Test worker log parsing and archiving using synthetic log lines."""

from pathlib import Path

import pytest

from lapsewatch.queries import operations
from lapsewatch.queries.operations_sql import JOB_TRACES_SQL, PARSE_WORKER_LOGS_SQL
from lapsewatch.sources.tables import WORKER_LOGS
from tests.support import assert_matches_sql, to_multiset, settings, write_tables
from tests.test_batch_cost import event_log
from tests.test_mailing import rows_shuffled

MIDNIGHT_EPOCH_SECONDS = 1_703_980_800
SAMPLE_LOG = """\
31.12.2023 00:00:00 | Worker started
31.12.2023 00:00:01 | #1 processing
31.12.2023 00:00:31 | Checked a@x
31.12.2023 00:00:31 | #1 stored
31.12.2023 00:00:31 | #1 charged
31.12.2023 00:00:35 | Mailed a@x text: hello
31.12.2023 00:00:35 | #1 done

31.12.2023 00:00:35 | #2 processing
31.12.2023 00:00:35 | #2 done
31.12.2023 00:00:36 | #3 processing
31.12.2023 00:00:40 | Mailed c@x text: hello
31.12.2023 00:00:40 | #2 done
"""


def test_jobs_are_traced_from_plain_log_files(spark, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "2023-12-31-worker-1.log").write_text(SAMPLE_LOG)
    assert to_multiset(
        operations.job_traces(spark, str(tmp_path)).drop("log_file")
    ) == to_multiset(
        [
            (2, 1, MIDNIGHT_EPOCH_SECONDS + 1, 34, True, "sent"),
            (9, 2, MIDNIGHT_EPOCH_SECONDS + 35, 0, False, "skipped"),
            (11, 3, MIDNIGHT_EPOCH_SECONDS + 36, None, False, "lost"),
        ]
    )


def build_log_rows(log_file, repeats=1):
    return [
        (log_file, *line) for line in enumerate(SAMPLE_LOG.splitlines() * repeats, 1)
    ]


def test_duplicates_and_nulls_do_not_affect_traces(spark, tmp_path):
    edge_case_rows = [
        ("a.log", 14, None),
        ("b.log", 1, None),
        ("b.log", 2, "31.12.2023 00:00:35 | #1 done"),
    ]
    rows = 2 * (build_log_rows("a.log") + build_log_rows(None) + edge_case_rows)
    traces_df = operations.job_traces(
        spark, write_tables(tmp_path, {WORKER_LOGS: rows[::-1]})
    )
    jobs = [(2, 34, True, "sent"), (9, 0, False, "skipped"), (11, None, False, "lost")]
    expected = [(log_file, *job) for log_file in ("a.log", None) for job in jobs]
    assert to_multiset(traces_df.drop("id", "started_at")) == to_multiset(expected)


@pytest.mark.parametrize("flood", [0, 50_000])
def test_large_log_is_deduplicated_with_bounded_shuffle(spark, tmp_path, flood):
    rows = 2 * build_log_rows("a.log", repeats=300) + build_log_rows("b.log")
    data_dir = write_tables(tmp_path / "input", {WORKER_LOGS: rows + flood * [rows[1]]})
    with event_log(spark, tmp_path / "events") as log:
        assert_matches_sql(
            operations.job_traces(spark, data_dir), data_dir, JOB_TRACES_SQL
        )
    assert rows_shuffled(log) < (2 if flood else 1) * len(rows)


def test_log_archiving_is_idempotent(spark, awkward_dir, warehouse):
    for _ in range(2):
        events_df = operations.parse_worker_logs(
            spark, awkward_dir, output=warehouse.root
        )
    assert_matches_sql(events_df, awkward_dir, PARSE_WORKER_LOGS_SQL)
    assert Path(warehouse.log_events.path, "run_day=2023-12-31").is_dir()
    unrecognised_lines_sql = f"""
        SELECT DISTINCT log_file, line_no, log_line, left(log_file, 10) AS run_day
        FROM worker_logs JOIN ({PARSE_WORKER_LOGS_SQL}) USING (log_file, line_no)
        WHERE event = 'other'"""
    assert_matches_sql(
        warehouse.unrecognised_lines.read(), awkward_dir, unrecognised_lines_sql
    )
