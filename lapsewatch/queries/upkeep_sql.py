"""DuckDB SQL equivalents of :mod:`lapsewatch.queries.upkeep`."""

from lapsewatch.queries.shared_sql import LOG_LINES, LATEST_VERDICTS

_READABLE_EXPIRY = "regexp_full_match(validts, '-?[0-9]{1,18}')"
_READABLE_AMOUNT = r"regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?')"
_IN_RANGE = "coalesce(abs(try_cast(amount AS DECIMAL(38, 2))) < 100000000, false)"
_KNOWN_STATUS = "lower(status) IN ('success', 'failed', 'pending')"
_GOOD_ORDER = f"""coalesce(id IS NOT NULL AND user_id IS NOT NULL AND {_READABLE_AMOUNT}
    AND {_IN_RANGE} AND payed IN ('0', '1'), false)"""
_GOOD_PAYMENT = f"""coalesce(id IS NOT NULL AND order_id IS NOT NULL AND {_READABLE_AMOUNT}
    AND {_IN_RANGE} AND length(pay_system) <= 50 AND {_KNOWN_STATUS}, false)"""

_NAMES_AND_ADDRESSES = """people AS (
    SELECT username, email FROM subscribers
    UNION ALL SELECT username, email FROM subscriber_imports),
texts AS (
    SELECT 'username' AS column_name, lower(username) AS key_value FROM people
    UNION ALL SELECT 'email', lower(email) FROM people)"""

LOAD_SUBSCRIBERS_SQL = f"""
WITH firsts AS (
    SELECT * FROM subscriber_imports
    WHERE length(username) <= 32 AND length(email) <= 320 AND confirmed IN ('0', '1')
        AND (validts IS NULL OR {_READABLE_EXPIRY})
    QUALIFY row_no = min(row_no) OVER (PARTITION BY lower(username))
        AND row_no = min(row_no) OVER (PARTITION BY lower(email)))
SELECT * FROM subscribers
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM subscribers) + row_number() OVER (ORDER BY row_no),
    username, try_cast(validts AS BIGINT), confirmed = '1', false, false, email
FROM firsts
WHERE lower(username) NOT IN (SELECT lower(username) FROM subscribers)
    AND lower(email) NOT IN (SELECT lower(email) FROM subscribers)"""

LOAD_ORDERS_AND_PAYMENTS_SQL = f"""
WITH order_faults AS (
    SELECT *, CASE WHEN NOT {_GOOD_ORDER} THEN 'bad_value'
        WHEN user_id NOT IN (SELECT id FROM accounts) THEN 'orphan' END AS fault
    FROM order_imports),
order_outcomes AS (
    SELECT row_no, id, coalesce(fault, CASE WHEN id IN (SELECT id FROM account_orders)
        OR row_no > min(row_no) OVER (PARTITION BY id, fault)
        THEN 'duplicate' ELSE 'loaded' END) AS outcome
    FROM order_faults),
payment_faults AS (
    SELECT *, CASE WHEN NOT {_GOOD_PAYMENT} THEN 'bad_value'
        WHEN order_id NOT IN (
            SELECT id FROM account_orders
            UNION SELECT id FROM order_outcomes WHERE outcome = 'loaded') THEN 'orphan' END AS fault
    FROM payment_imports)
SELECT 'order_imports' AS table_name, row_no, outcome FROM order_outcomes
UNION ALL
SELECT 'payment_imports', row_no, coalesce(fault, CASE WHEN id IN (SELECT id FROM payments)
    OR row_no > min(row_no) OVER (PARTITION BY id, fault) THEN 'duplicate' ELSE 'loaded' END)
FROM payment_faults"""

UPSERT_PAYMENTS_SQL = f"""
WITH incoming AS (
    SELECT * FROM payment_imports WHERE {_GOOD_PAYMENT}
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id))
SELECT * FROM payments ANTI JOIN incoming USING (id)
UNION ALL
SELECT id, order_id, try_cast(amount AS DECIMAL(10, 2)), pay_system, status FROM incoming"""

APPLY_VERDICTS_SQL = f"""
WITH {LATEST_VERDICTS}
SELECT id, username, validts, confirmed, checked OR verdict IS NOT NULL AS checked,
    coalesce(verdict, valid) AS valid, email
FROM subscribers LEFT JOIN newest USING (id)"""

RECOVER_LOGGED_VERDICTS_SQL = f"""
WITH {LOG_LINES},
owned AS (
    SELECT *, max(CASE WHEN step = 'processing' THEN line_no END) OVER so_far AS opened_on,
        arg_max(n, CASE WHEN step = 'processing' THEN line_no END) OVER so_far AS id
    FROM lines WINDOW so_far AS (PARTITION BY log_file ORDER BY line_no)),
in_time AS (
    SELECT * FROM owned QUALIFY line_no < min(CASE WHEN step = 'done' AND n = id THEN line_no END)
        OVER (PARTITION BY log_file, opened_on)),
proved AS (
    SELECT id, bool_or(starts_with(body, 'Mailed ')) AS verdict,
        arg_min(substr(body, 9), line_no) FILTER (starts_with(body, 'Checked ')) AS email,
        arg_min(t, line_no) FILTER (starts_with(body, 'Checked ')) AS checked_at
    FROM in_time GROUP BY log_file, opened_on, id)
SELECT id, verdict AS valid, checked_at FROM proved JOIN subscribers USING (id, email)
WHERE NOT checked
QUALIFY row_number() OVER (PARTITION BY id ORDER BY checked_at DESC, verdict) = 1"""


def _reliable_ids_sql(orders: str, payments: str) -> str:
    return f"""
        SELECT user_id FROM {orders} GROUP BY user_id
        HAVING count(*) FILTER (payed) / nullif(count(*) FILTER (NOT payed), 0) > 2
        INTERSECT
        SELECT user_id FROM {payments} JOIN {orders} o ON o.id = order_id GROUP BY user_id
        HAVING count(*) FILTER (lower(status) <> 'success') / count(*) < 0.15"""


REFRESH_RELIABLE_ACCOUNTS_SQL = f"""
WITH all_orders AS (
    SELECT id, user_id, payed FROM account_orders
    UNION ALL (
        SELECT id, user_id, payed = '1' FROM order_imports
        WHERE {_GOOD_ORDER} AND user_id IN (SELECT id FROM accounts)
            AND id NOT IN (SELECT id FROM account_orders)
        QUALIFY row_no = min(row_no) OVER (PARTITION BY id))),
incoming AS (
    SELECT id, order_id, status FROM payment_imports
    WHERE {_GOOD_PAYMENT} AND order_id IN (SELECT id FROM all_orders)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id)),
merged AS (
    SELECT id, order_id, status FROM payments ANTI JOIN incoming USING (id)
    UNION ALL SELECT * FROM incoming),
kept_orders AS (SELECT * FROM all_orders ANTI JOIN delete_requests ON id = order_id),
standings AS (
    SELECT *, id IN ({_reliable_ids_sql("account_orders", "payments")}) AS was_listed,
        id IN ({_reliable_ids_sql("kept_orders", "merged")}) AS qualifies,
        id IN (SELECT account_id FROM delete_requests WHERE account_id IS NOT NULL) AS gone
    FROM accounts)
SELECT id, username, CASE WHEN gone THEN 'deleted' WHEN NOT was_listed THEN 'joined'
    WHEN qualifies THEN 'stayed' ELSE 'left' END AS change
FROM standings WHERE was_listed OR qualifies AND NOT gone"""

CASCADE_DELETE_SQL = """
WITH closed AS (SELECT id FROM accounts SEMI JOIN delete_requests ON id = account_id),
cancelled AS (
    SELECT id FROM account_orders
    WHERE id IN (SELECT order_id FROM delete_requests) OR user_id IN (SELECT id FROM closed))
SELECT 'accounts' AS table_name, id FROM accounts ANTI JOIN closed USING (id)
UNION ALL SELECT 'account_orders', id FROM account_orders ANTI JOIN cancelled USING (id)
UNION ALL SELECT 'payments', id FROM payments WHERE order_id NOT IN (SELECT id FROM cancelled)"""

CONFORM_ROWS_SQL = f"""
SELECT row_no, username,
    CASE WHEN {_READABLE_EXPIRY} THEN try_cast(validts AS BIGINT) END AS validts,
    CASE confirmed WHEN '1' THEN true WHEN '0' THEN false END AS confirmed,
    false AS checked, false AS valid, email
FROM subscriber_imports"""

_AMOUNT_RULES = f"""WHEN NOT {_READABLE_AMOUNT} THEN 'bad_type'
    WHEN NOT {_IN_RANGE} THEN 'decimal_range'"""
_REQUIRED_CELLS = (
    ("subscriber_imports", "username", "WHEN length(username) > 32 THEN 'max_length'"),
    ("subscriber_imports", "email", "WHEN length(email) > 320 THEN 'max_length'"),
    (
        "subscriber_imports",
        "confirmed",
        "WHEN confirmed NOT IN ('0', '1') THEN 'bad_type'",
    ),
    ("order_imports", "id", ""),
    ("order_imports", "user_id", ""),
    ("order_imports", "amount", _AMOUNT_RULES),
    ("order_imports", "payed", "WHEN payed NOT IN ('0', '1') THEN 'bad_type'"),
    ("payment_imports", "id", ""),
    ("payment_imports", "order_id", ""),
    ("payment_imports", "amount", _AMOUNT_RULES),
    ("payment_imports", "pay_system", "WHEN length(pay_system) > 50 THEN 'max_length'"),
    ("payment_imports", "status", f"WHEN NOT {_KNOWN_STATUS} THEN 'status_domain'"),
)
_REQUIRED_CELL_RULES = " UNION ALL ".join(
    f"""SELECT '{feed}' AS table_name, row_no, '{column}' AS column_name,
        CASE WHEN {column} IS NULL THEN 'not_null' {rules} END AS rule FROM {feed}"""
    for feed, column, rules in _REQUIRED_CELLS
)

COLUMN_VIOLATIONS_SQL = f"""
SELECT * FROM ({_REQUIRED_CELL_RULES}) WHERE rule IS NOT NULL
UNION ALL
SELECT 'subscriber_imports', row_no, 'validts', 'bad_type'
FROM subscriber_imports WHERE NOT {_READABLE_EXPIRY}"""

DUPLICATE_KEYS_SQL = f"""
WITH {_NAMES_AND_ADDRESSES},
key_cells AS (
    SELECT 'subscribers' AS table_name, * FROM texts
    UNION ALL SELECT 'account_orders', 'id', id::VARCHAR FROM account_orders
    UNION ALL SELECT 'account_orders', 'id', id::VARCHAR FROM order_imports
    UNION ALL SELECT 'payments', 'id', id::VARCHAR FROM payments
    UNION ALL SELECT 'payments', 'id', id::VARCHAR FROM payment_imports)
SELECT table_name, column_name, key_value, count(*) AS n
FROM key_cells WHERE key_value IS NOT NULL GROUP BY ALL HAVING n > 1"""

ACCENT_INSENSITIVE_DUPLICATES_SQL = f"""
WITH {_NAMES_AND_ADDRESSES}
SELECT column_name, strip_accents(key_value) AS folded, count(*) AS n,
    count(DISTINCT key_value) AS spellings
FROM texts WHERE key_value IS NOT NULL GROUP BY ALL HAVING spellings > 1"""

ORPHAN_ROWS_SQL = """
SELECT 'account_orders' AS table_name, id, user_id AS missing_id, amount
FROM account_orders WHERE user_id NOT IN (SELECT id FROM accounts)
UNION ALL
SELECT 'payments', id, order_id, amount
FROM payments WHERE order_id NOT IN (SELECT id FROM account_orders)"""
