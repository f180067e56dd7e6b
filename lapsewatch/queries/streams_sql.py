"""DuckDB SQL that reproduces the final dry-run results of :mod:`lapsewatch.queries.streams`."""

from lapsewatch.queries.shared_sql import (
    ACCEPTED,
    LOG_LINES,
    MESSAGE,
    LATEST_VERDICTS,
    PROFILES,
    SENDABLE,
    VALID_JOBS,
)

STREAM_REMINDERS_SQL = f"""
WITH {VALID_JOBS} SELECT DISTINCT as_of, id, {MESSAGE} FROM usable WHERE {SENDABLE}"""

STREAM_COUNTERS_SQL = f"""
WITH {VALID_JOBS}
SELECT count(*) AS handled, count(*) FILTER ({SENDABLE}) AS sent,
    count(*) FILTER (NOT checked) AS spent,
    (SELECT count(DISTINCT job_no) FROM job_queue) - count(*) AS corrupt
FROM usable"""

STREAM_JOB_TRAIL_SQL = f"""
WITH {VALID_JOBS},
queued AS (
    SELECT q.job_no, q.as_of, id, checked, valid, email
    FROM (SELECT DISTINCT job_no, as_of FROM job_queue) q LEFT JOIN usable USING (job_no))
SELECT job_no, as_of, id, 1 AS seq, 'processing' AS event FROM queued
UNION ALL SELECT job_no, as_of, id, 2, 'checked' FROM queued WHERE NOT checked
UNION ALL SELECT job_no, as_of, id, 3, 'verdict_stored' FROM queued WHERE NOT checked
UNION ALL SELECT job_no, as_of, id, 4, 'charged' FROM queued WHERE NOT checked
UNION ALL SELECT job_no, as_of, id, 5,
    CASE WHEN id IS NULL THEN 'corrupt' WHEN {SENDABLE} THEN 'sent' ELSE 'skipped' END
FROM queued"""

STREAM_APPLY_VERDICTS_SQL = f"""
WITH {LATEST_VERDICTS}
SELECT id, checked OR verdict IS NOT NULL AS checked, coalesce(verdict, valid) AS valid, verdict_no
FROM subscribers LEFT JOIN newest USING (id)"""

STREAM_VALIDATE_ONCE_SQL = f"""
WITH {VALID_JOBS}
SELECT email, {ACCEPTED} AS verdict, count(*) AS jobs, count(*) - 1 AS saved
FROM usable WHERE NOT checked GROUP BY email"""

STREAM_DELIVERY_WINDOWS_SQL = """
SELECT floor(epoch(attempted_at) / 600)::BIGINT * 600 AS window_start, count(*) AS attempts,
    count(*) FILTER (status = 'sent') AS sent, (attempts - sent) / attempts AS failure_rate
FROM (SELECT DISTINCT * FROM delivery_receipts) GROUP BY window_start"""

STREAM_MATCH_RECEIPTS_SQL = f"""
WITH {VALID_JOBS}
SELECT j.as_of, id, epoch_us(min(attempted_at)) - epoch_us(min(enqueued_at)) AS wait_micros
FROM usable j JOIN delivery_receipts r
    ON r.as_of = j.as_of AND subscriber_id = id AND status = 'sent'
GROUP BY j.as_of, id"""

STREAM_WORKER_SESSIONS_SQL = f"""
WITH {LOG_LINES},
gaps AS (
    SELECT log_file, t, t - lag(t) OVER (PARTITION BY log_file ORDER BY t) AS gap
    FROM lines WHERE t IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY log_file ORDER BY t) AS spell FROM gaps)
SELECT log_file, min(t) AS first_at, max(t) AS last_at, count(*) AS line_count
FROM numbered GROUP BY log_file, spell"""

STREAM_RELIABLE_ACCOUNTS_SQL = f"""
WITH {PROFILES} SELECT id, username, total_payments, failed_payments FROM reliable"""
