"""Shared SQL expressions and common table expressions (CTEs)."""

from lapsewatch.queries import DRY_RUN_AS_OF

NOW = f"{DRY_RUN_AS_OF}::BIGINT"
ACCEPTED = "(md5(email) < '8')"
SENDABLE = f"(CASE WHEN checked THEN valid ELSE {ACCEPTED} END)"
FAILED = "(lower(status) <> 'success')"
DOMAIN = "lower(regexp_extract(email, '@([^@]*)$', 1))"
MESSAGE = """
    'info@website.com' AS sender, email AS recipient,
    username || ', your subscription is expiring soon' AS body"""


def due_at(as_of_expr: str = NOW) -> str:
    """Return a SQL predicate matching subscribers due for a reminder at ``as_of_expr``."""
    return f"""(validts > {as_of_expr} AND validts <= {as_of_expr} + 86400
        OR validts BETWEEN {as_of_expr} + 172800 AND {as_of_expr} + 259200)"""


DUE = f"""due AS (
    SELECT *, CASE WHEN validts <= {NOW} + 86400 THEN 1 ELSE 3 END AS lead_days
    FROM subscribers WHERE {due_at()})"""

LATEST_VERDICTS = """newest AS (
    SELECT subscriber_id AS id, verdict, verdict_no FROM email_verdicts WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subscriber_id ORDER BY answered_at DESC, verdict_no DESC) = 1)"""


def _json_integer(key: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(doc, '$.{key}') AS BIGINT) END"""


def _json_flag(key: str) -> str:
    return f"CASE {_json_integer(key)} WHEN 0 THEN false WHEN 1 THEN true END"


def _json_string(key: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR'
        THEN json_extract_string(doc, '$.{key}') END"""


VALID_JOBS = f"""documents_queued AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM job_queue),
job_fields AS (
    SELECT job_no, as_of, enqueued_at, payload, {_json_integer("id")} AS id,
        {_json_string("username")} AS username, {_json_integer("validts")} AS validts,
        {_json_flag("confirmed")} AS confirmed, {_json_flag("checked")} AS checked,
        {_json_flag("valid")} AS valid, {_json_string("email")} AS email
    FROM documents_queued),
usable AS (
    SELECT * FROM job_fields
    WHERE id IS NOT NULL AND username IS NOT NULL AND email IS NOT NULL
        AND checked IS NOT NULL AND valid IS NOT NULL)"""

LOG_LINES = r"""timed AS (
    SELECT DISTINCT *, left(log_file, 10) AS run_day,
        CASE WHEN regexp_matches(
                log_line, '^\d\d\.\d\d\.\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d \| ')
            THEN epoch(try_strptime(left(log_line, 19), '%d.%m.%Y %H:%M:%S'))::BIGINT END AS t
    FROM worker_logs),
bodies AS (SELECT *, CASE WHEN t IS NOT NULL THEN substr(log_line, 23) END AS body FROM timed),
lines AS (
    SELECT *, try_cast(regexp_extract(body, '^#(\d{1,18}) ', 1) AS BIGINT) AS n,
        regexp_extract(body, '^#\d{1,18} (processing|stored|charged|done)$', 1) AS step,
        CASE WHEN regexp_matches(body, '(?s)^Mailed .* text: ')
            THEN regexp_extract(body, '(?s)^Mailed (.*?) text: ', 1) END AS mailed
    FROM bodies)"""

PAYMENTS_WITH_USER_ID = f"""owned AS (
    SELECT p.*, o.user_id, {FAILED} AS failed
    FROM payments p JOIN account_orders o ON o.id = p.order_id)"""

PROFILES = f"""{PAYMENTS_WITH_USER_ID},
order_counts AS (
    SELECT user_id, count(*) FILTER (payed) AS paid_orders,
        count(*) FILTER (NOT payed) AS unpaid_orders
    FROM account_orders GROUP BY user_id),
payment_counts AS (
    SELECT user_id, count(*) AS total_payments, count(*) FILTER (failed) AS failed_payments
    FROM owned GROUP BY user_id),
profiles AS (
    SELECT id, username, paid_orders, unpaid_orders, total_payments, failed_payments
    FROM order_counts JOIN payment_counts USING (user_id) JOIN accounts ON id = user_id),
reliable AS (
    SELECT * FROM profiles
    WHERE paid_orders / nullif(unpaid_orders, 0) > 2 AND failed_payments / total_payments < 0.15)"""
