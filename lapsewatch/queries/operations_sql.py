"""DuckDB SQL equivalents of :mod:`lapsewatch.queries.operations` with dry-run defaults."""

from lapsewatch.queries.shared_sql import (
    LOG_LINES,
    LATEST_VERDICTS,
    NOW,
    VALID_JOBS,
    due_at,
)

_TASKS = f"""{VALID_JOBS}, {LOG_LINES},
tasks AS (
    SELECT as_of, id, job_no, payload, EXISTS (
        SELECT 1 FROM lines WHERE step = 'done' AND n = id
            AND run_day = strftime(make_timestamp(as_of * 1000000), '%Y-%m-%d')) AS is_done
    FROM usable QUALIFY job_no = max(job_no) OVER (PARTITION BY as_of, id))"""

DECODE_JOBS_SQL = f"""
WITH {VALID_JOBS}
SELECT job_no, as_of, id, username, validts, confirmed, checked, valid, email, id IS NULL corrupt
FROM (SELECT DISTINCT job_no, as_of FROM job_queue) LEFT JOIN usable USING (job_no, as_of)"""

STALE_JOBS_SQL = f"""
WITH {VALID_JOBS}
SELECT job_no, as_of, j.id,
    CASE WHEN s.id IS NULL THEN 'deleted'
        WHEN lower(j.email) <> lower(s.email) THEN 'email_changed'
        WHEN j.validts IS DISTINCT FROM s.validts THEN 'expiry_changed'
        WHEN j.checked <> s.checked OR j.valid <> s.valid THEN 'verdict_changed' END AS reason
FROM usable j LEFT JOIN subscribers s ON s.id = j.id WHERE reason IS NOT NULL"""

MISSED_REMINDERS_SQL = f"""
WITH {VALID_JOBS},
expected AS (
    SELECT as_of, id, CASE WHEN validts <= as_of + 86400 THEN 1 ELSE 3 END AS lead_days
    FROM (SELECT DISTINCT as_of FROM job_queue) JOIN subscribers ON {due_at("as_of")})
SELECT * FROM expected ANTI JOIN usable USING (as_of, id)"""

RUN_PROGRESS_SQL = f"""
WITH {_TASKS},
runs AS (
    SELECT as_of, count(id) AS jobs, count(*) FILTER (is_done) AS handled
    FROM (SELECT DISTINCT as_of FROM job_queue) LEFT JOIN tasks USING (as_of) GROUP BY as_of)
SELECT *, coalesce(100 * handled // nullif(jobs, 0), 100)::INT AS "percent",
    handled = jobs AS finished
FROM runs"""

REQUEUE_LOST_JOBS_SQL = f"""
WITH {_TASKS} SELECT as_of, id, job_no, payload FROM tasks WHERE NOT is_done"""

SUBSCRIBER_HISTORY_SQL = f"""
WITH {VALID_JOBS},
seen AS (SELECT * FROM usable QUALIFY job_no = max(job_no) OVER (PARTITION BY id, as_of)),
versions AS (
    SELECT * FROM seen
    QUALIFY lag((email, validts, checked, valid)) OVER (PARTITION BY id ORDER BY as_of)
        IS DISTINCT FROM (email, validts, checked, valid))
SELECT id, as_of AS seen_from, lead(as_of) OVER (PARTITION BY id ORDER BY as_of) AS seen_until,
    email, validts, checked, valid
FROM versions"""

RENEWAL_AFTER_REMINDER_SQL = f"""
WITH {VALID_JOBS},
ended AS (
    SELECT id, validts, count(DISTINCT r.as_of)::INT AS reminders
    FROM usable j LEFT JOIN delivery_receipts r
        ON r.as_of = j.as_of AND subscriber_id = id AND status = 'sent'
    WHERE validts <= {NOW} GROUP BY id, validts)
SELECT reminders, count(*) AS terms, count(*) FILTER (s.validts > t.validts) AS renewed,
    renewed / terms AS renewal_rate
FROM ended t LEFT JOIN subscribers s USING (id) GROUP BY reminders"""

PARSE_WORKER_LOGS_SQL = f"""
WITH {LOG_LINES},
kinds AS (
    SELECT *, CASE WHEN log_line = 'Queue empty' THEN 'waiting'
        WHEN body = 'Worker started' THEN 'started'
        WHEN body = 'Worker stopped' THEN 'stopped'
        WHEN step <> '' THEN step
        WHEN n IS NOT NULL AND regexp_matches(body, '^#[0-9]+ error: ') THEN 'error'
        WHEN starts_with(body, 'Checked ') THEN 'checked'
        WHEN mailed IS NOT NULL THEN 'mailed' ELSE 'other' END AS event
    FROM lines)
SELECT log_file, line_no, event, CASE WHEN event <> 'other' THEN t END AS logged_at,
    CASE WHEN event <> 'other' THEN n END AS id,
    CASE WHEN event = 'checked' THEN substr(body, 9) ELSE mailed END AS email
FROM kinds"""

JOB_TRACES_SQL = f"""
WITH {LOG_LINES},
owned AS (
    SELECT *, max(CASE WHEN step = 'processing' THEN line_no END)
        OVER (PARTITION BY log_file ORDER BY line_no) AS opened_on
    FROM lines)
SELECT j.log_file, j.line_no, j.n AS id, j.t AS started_at,
    arg_min(l.t, l.line_no) FILTER (l.step = 'done' AND l.n = j.n) - j.t AS duration,
    count(*) FILTER (l.step = 'charged' AND l.n = j.n) > 0 AS charged,
    CASE WHEN duration IS NULL THEN 'lost'
        WHEN bool_or(starts_with(l.body, 'Mailed ')) THEN 'sent' ELSE 'skipped' END AS outcome
FROM lines j JOIN owned l ON l.log_file = j.log_file AND l.opened_on = j.line_no
GROUP BY j.log_file, j.line_no, j.n, j.t"""

CUMULATIVE_SPEND_SQL = f"""
WITH {LOG_LINES},
daily AS (SELECT run_day, count(*) FILTER (step = 'charged') AS spent FROM lines GROUP BY run_day)
SELECT *, (sum(spent) OVER (ORDER BY run_day))::BIGINT AS spent_total FROM daily"""

REPEAT_CHARGES_SQL = f"""
WITH {LOG_LINES}
SELECT n AS id, count(*) AS charges, count(*) - 1 AS wasted, count(DISTINCT run_day) AS run_days,
    min(t) AS first_at, max(t) AS last_at
FROM lines WHERE step = 'charged' GROUP BY n HAVING count(*) > 1"""

DUPLICATE_SENDS_SQL = f"""
WITH {LOG_LINES}
SELECT run_day, lower(mailed) AS recipient, count(*) AS sends, count(DISTINCT log_file) AS workers,
    max(t) - min(t) AS span_seconds
FROM lines WHERE mailed IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

RUN_THROUGHPUT_SQL = f"""
WITH {LOG_LINES},
marked AS (
    SELECT *, line_no = max(line_no) OVER (PARTITION BY log_file) AS is_last,
        count(*) FILTER (step = 'done') OVER (PARTITION BY run_day, floor(t / 60)) AS in_minute
    FROM lines)
SELECT run_day, count(DISTINCT log_file) AS workers,
    count(*) FILTER (is_last AND body IS DISTINCT FROM 'Worker stopped') AS unfinished_workers,
    count(*) FILTER (step = 'done') AS handled, max(t) - min(t) AS elapsed,
    handled / nullif(elapsed, 0) AS jobs_per_second, max(in_minute) AS peak_per_minute
FROM marked GROUP BY run_day"""

DELIVERY_OUTAGES_SQL = """
WITH bad AS (
    SELECT as_of, floor(epoch(attempted_at) / 600)::BIGINT AS w, count(*) AS n,
        count(*) FILTER (status IS DISTINCT FROM 'sent') AS f
    FROM (SELECT DISTINCT * FROM delivery_receipts) GROUP BY ALL HAVING f / n >= 0.8),
spells AS (SELECT *, w - row_number() OVER (PARTITION BY as_of ORDER BY w) AS spell FROM bad)
SELECT as_of, 600 * min(w) AS started_at, 600 * (max(w) + 1) AS ended_at,
    sum(n)::BIGINT AS attempts, sum(f)::BIGINT AS failed, sum(n) >= 10 AS conclusive
FROM spells GROUP BY as_of, spell"""

UNCONFIRMED_SENDS_SQL = f"""
WITH {LOG_LINES},
mailings AS (
    SELECT run_day, arg_max(n, CASE WHEN step = 'processing' THEN line_no END)
        OVER (PARTITION BY log_file ORDER BY line_no) AS id
    FROM lines QUALIFY starts_with(body, 'Mailed ') AND id IS NOT NULL)
SELECT run_day, id,
    CASE WHEN count(receipt_no) = 0 THEN 'no_receipt' WHEN count(status) = 0 THEN 'no_answer'
        ELSE 'refused' END AS reason
FROM mailings LEFT JOIN delivery_receipts ON subscriber_id = id
    AND run_day = strftime(make_timestamp(as_of * 1000000), '%Y-%m-%d')
GROUP BY run_day, id HAVING count(*) FILTER (status = 'sent') = 0"""

VERDICT_CONFLICTS_SQL = f"""
WITH {LATEST_VERDICTS}
SELECT id, count(DISTINCT v.verdict_no) FILTER (v.verdict) AS accepted,
    count(DISTINCT v.verdict_no) FILTER (NOT v.verdict) AS rejected, n.verdict AS newest
FROM email_verdicts v JOIN newest n ON id = subscriber_id
GROUP BY id, n.verdict HAVING count(DISTINCT v.verdict) = 2"""
