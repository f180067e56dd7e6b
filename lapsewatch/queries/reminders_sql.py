"""DuckDB SQL equivalents of :mod:`lapsewatch.queries.reminders` in dry-run mode."""

from lapsewatch.queries.shared_sql import (
    ACCEPTED,
    DUE,
    MESSAGE,
    LATEST_VERDICTS,
    NOW,
    SENDABLE,
    due_at,
)

_KNOWN_OUTCOMES = f"""{DUE}, {LATEST_VERDICTS},
known AS (
    SELECT *, NOT checked AND verdict IS NOT NULL AS charged,
        CASE WHEN checked THEN valid ELSE coalesce(verdict, false) END AS sendable
    FROM due LEFT JOIN newest USING (id))"""

_DELIVERED = f"SELECT subscriber_id FROM delivery_receipts WHERE as_of = {NOW} AND status = 'sent'"

ACTIVE_SUBSCRIBERS_SQL = f"SELECT * FROM subscribers WHERE validts > {NOW}"

DUE_SUBSCRIBERS_SQL = f"WITH {DUE} SELECT * FROM due"

COUNT_READY_SQL = f"WITH {DUE} SELECT count(*) AS ready FROM due WHERE valid"

NEEDS_VALIDATION_SQL = f"WITH {DUE} SELECT id, email FROM due WHERE NOT checked"

PAGE_DUE_SUBSCRIBERS_SQL = f"""
WITH {DUE} SELECT * EXCLUDE (lead_days) FROM due ORDER BY id LIMIT 100 OFFSET 20"""

ASSIGN_BATCHES_SQL = f"""
WITH {DUE}
SELECT id, email,
    (row_number() OVER (ORDER BY id) - 1) // least(count(*) OVER () // 150 + 1, 2000) + 1 batch_no
FROM due"""

VALIDATE_EMAILS_SQL = f"""
WITH {DUE} SELECT id, email, {ACCEPTED} AS verdict FROM due WHERE NOT checked"""

RESOLVE_OUTCOMES_SQL = (
    f"WITH {_KNOWN_OUTCOMES} SELECT id, lead_days, charged, sendable FROM known"
)

RENDER_MESSAGES_SQL = f"""
WITH {_KNOWN_OUTCOMES} SELECT {NOW} AS as_of, id, {MESSAGE} FROM known WHERE sendable"""

RUN_SUMMARY_SQL = f"""
WITH {_KNOWN_OUTCOMES}
SELECT count(*) AS handled, count(*) FILTER (sendable) AS sent, count(*) FILTER (charged) AS spent
FROM known"""

AUDIT_LOG_SQL = f"""
WITH {DUE},
trail AS (
    SELECT id, 1 AS seq, 'processing' AS event FROM due
    UNION ALL SELECT id, 2, 'checked' FROM due WHERE NOT checked
    UNION ALL SELECT id, 3, 'verdict_stored' FROM due WHERE NOT checked
    UNION ALL SELECT id, 4, 'charged' FROM due WHERE NOT checked
    UNION ALL SELECT id, 5, CASE WHEN {SENDABLE} THEN 'sent' ELSE 'skipped' END FROM due)
SELECT *, '01.01.2024 00:00:00' AS logged_at FROM trail"""

RUN_CAMPAIGN_SQL = (
    f"WITH {DUE} SELECT {NOW} AS as_of, id, {MESSAGE} FROM due WHERE {SENDABLE}"
)

DAILY_CAMPAIGNS_SQL = f"""
WITH runs AS (SELECT {NOW} + 86400 * k AS as_of FROM range(4) t(k)),
jobs AS (
    SELECT *, as_of = min(as_of) OVER (PARTITION BY id) AS is_first
    FROM runs JOIN subscribers ON {due_at("as_of")}),
totals AS (
    SELECT as_of, count(id) AS handled, count(*) FILTER ({SENDABLE}) AS sent,
        count(*) FILTER (is_first AND NOT checked) AS spent
    FROM runs LEFT JOIN jobs USING (as_of) GROUP BY as_of)
SELECT *, (sum(spent) OVER (ORDER BY as_of))::BIGINT AS spent_total FROM totals"""

MAILING_LEDGER_SQL = f"""
WITH starts AS (
    SELECT start_no, {NOW} + 86400 * k AS as_of
    FROM (VALUES (1, 0), (2, 0), (3, 1), (4, 2), (5, 2)) t(start_no, k)),
queued AS (
    SELECT *, NOT checked AND as_of = min(as_of) OVER (PARTITION BY id) AS is_bought,
        checked OR start_no > 1 OR right(md5(email), 1) > '3' AS is_decided
    FROM starts JOIN subscribers ON {due_at("as_of")}),
totals AS (
    SELECT start_no, s.as_of, count(id) AS jobs, count(*) FILTER (is_decided) AS handled,
        count(*) FILTER (is_decided AND {SENDABLE}) AS sent,
        count(*) FILTER (is_decided AND is_bought) AS spent
    FROM starts s LEFT JOIN queued USING (start_no) GROUP BY start_no, s.as_of),
runs AS (SELECT as_of, max(spent) AS spent FROM totals GROUP BY as_of)
SELECT *, handled = jobs AS finished,
    spent + (SELECT coalesce(sum(r.spent), 0) FROM runs r WHERE r.as_of < totals.as_of)::BIGINT
        AS spent_total
FROM totals"""

RESUME_CAMPAIGN_SQL = f"""
WITH {DUE}, {LATEST_VERDICTS},
judged AS (
    SELECT id, CASE WHEN checked THEN valid ELSE coalesce(n.verdict, {ACCEPTED}) END AS verdict,
        CASE WHEN checked THEN 'stored' WHEN n.verdict IS NULL THEN 'new' ELSE 'bought' END
            AS verdict_source
    FROM due LEFT JOIN newest n USING (id))
SELECT *,
    CASE WHEN id IN ({_DELIVERED}) THEN 'already_sent' WHEN verdict THEN 'send' ELSE 'skip' END
        AS action
FROM judged"""

ENQUEUE_DUE_JOBS_SQL = f"""
WITH {DUE}
SELECT {NOW} AS as_of, id,
    json_object('id', id, 'username', username, 'validts', validts, 'confirmed', confirmed::INT,
        'checked', checked::INT, 'valid', valid::INT, 'email', email)::VARCHAR AS payload
FROM due"""

SEND_AND_REPORT_SQL = f"""
WITH {DUE}
SELECT {NOW} AS as_of, count(*) AS jobs, count(*) AS handled, count(*) FILTER ({SENDABLE}) AS sent,
    count(*) FILTER (NOT checked) AS spent, 100 AS "percent", true AS finished
FROM due"""

DELIVER_MESSAGES_SQL = f"""
WITH {DUE}
SELECT {NOW} AS as_of, id, 'sent' AS status
FROM due WHERE {SENDABLE} AND id NOT IN ({_DELIVERED})"""

RETRY_DELIVERIES_SQL = """
WITH undelivered AS (
    SELECT as_of, subscriber_id FROM delivery_receipts
    GROUP BY ALL HAVING count(*) FILTER (status = 'sent') = 0),
offers AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM undelivered),
accepted AS (
    SELECT as_of, subscriber_id,
        min(k) FILTER (md5(concat_ws(':', as_of, subscriber_id, k)) < '8') AS k
    FROM offers GROUP BY as_of, subscriber_id)
SELECT as_of, subscriber_id, coalesce(k, 5) AS attempts,
    CASE WHEN k IS NULL THEN 'dead' ELSE 'sent' END AS status
FROM accepted"""
