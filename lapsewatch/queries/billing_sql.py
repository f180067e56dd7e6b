"""DuckDB SQL equivalents of the queries in :mod:`lapsewatch.queries.billing`."""

from lapsewatch.queries.shared_sql import FAILED, PAYMENTS_WITH_USER_ID, PROFILES

_COLLECTED = f"""collections AS (
    SELECT o.id, user_id, o.amount, payed, count(p.id) AS successes,
        coalesce(sum(p.amount), 0)::DECIMAL(20, 2) AS collected
    FROM account_orders o LEFT JOIN payments p ON order_id = o.id AND NOT {FAILED}
    GROUP BY ALL)"""

RELIABLE_ACCOUNTS_SQL = f"WITH {PROFILES} SELECT id, username FROM reliable"

PAYMENTS_WITH_OWNER_SQL = (
    f"WITH {PAYMENTS_WITH_USER_ID} SELECT * EXCLUDE (failed) FROM owned"
)

ORDER_STATS_SQL = f"WITH {PROFILES} SELECT * FROM order_counts"

PAYMENT_STATS_SQL = f"WITH {PROFILES} SELECT * FROM payment_counts"

ACCOUNT_PROFILES_SQL = f"WITH {PROFILES} SELECT * FROM profiles"

RELIABILITY_REASONS_SQL = f"""
WITH {PROFILES}
SELECT id, paid_orders / nullif(unpaid_orders, 0) AS paid_ratio,
    failed_payments / total_payments AS failure_rate,
    CASE WHEN paid_orders IS NULL THEN 'no_orders' WHEN total_payments IS NULL THEN 'no_payments'
        WHEN failure_rate >= 0.15 THEN 'many_failures' WHEN unpaid_orders = 0 THEN 'fully_paid'
        WHEN paid_ratio <= 2 THEN 'few_paid' ELSE 'reliable' END AS reason
FROM accounts
    LEFT JOIN order_counts o ON o.user_id = id LEFT JOIN payment_counts p ON p.user_id = id"""

RELIABILITY_THRESHOLD_GRID_SQL = f"""
WITH {PROFILES},
grid AS (
    SELECT *, unnest([5, 10, 15, 20, 30]) AS max_failure_percent
    FROM (SELECT unnest([1, 2, 3, 5]) AS min_paid_ratio))
SELECT min_paid_ratio, max_failure_percent,
    count(*) FILTER (paid_orders / nullif(unpaid_orders, 0) > min_paid_ratio) AS reliable,
    reliable + count(*) FILTER (unpaid_orders = 0) AS with_fully_paid
FROM grid LEFT JOIN profiles ON 100 * failed_payments < max_failure_percent * total_payments
GROUP BY min_paid_ratio, max_failure_percent"""

RECONCILE_ORDERS_SQL = f"""
WITH {_COLLECTED}
SELECT id, user_id, amount, collected,
    CASE WHEN payed AND collected < amount THEN 'underpaid'
        WHEN successes > 0 AND collected > amount THEN 'overpaid'
        WHEN NOT payed AND successes > 0 AND collected = amount THEN 'unflagged' END AS issue
FROM collections WHERE issue IS NOT NULL"""

EXCESS_PAYMENTS_SQL = f"""
SELECT p.id, order_id, p.amount,
    (sum(p.amount) OVER earlier)::DECIMAL(20, 2) AS paid_before
FROM payments p JOIN account_orders o ON o.id = order_id WHERE NOT {FAILED}
WINDOW earlier AS (
    PARTITION BY order_id ORDER BY p.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY paid_before >= o.amount"""

TOP_DEBTORS_SQL = f"""
WITH {_COLLECTED},
debts AS (
    SELECT user_id AS id, sum(amount - collected)::DECIMAL(20, 2) AS debt, count(*) AS open_orders
    FROM collections WHERE NOT payed AND amount > collected GROUP BY user_id)
SELECT (row_number() OVER (ORDER BY debt DESC, id))::INT AS place, id, username, debt, open_orders
FROM accounts JOIN debts USING (id) ORDER BY place LIMIT 100"""

PAY_SYSTEM_REPORT_SQL = """
WITH levels AS (
    SELECT coalesce(a, 'ALL') AS pay_system, coalesce(b, 'ALL') AS status, count(*) AS payments,
        count(DISTINCT order_id) AS order_count, sum(amount)::DECIMAL(20, 2) AS amount_total
    FROM (SELECT lower(pay_system) AS a, lower(status) AS b, order_id, amount FROM payments)
    GROUP BY ROLLUP (a, b) HAVING count(*) > 0)
SELECT own.*, own.payments / above.payments AS share
FROM levels own JOIN levels above ON above.status = 'ALL'
    AND above.pay_system = CASE WHEN own.status = 'ALL' THEN 'ALL' ELSE own.pay_system END"""

PAYMENT_RETRY_OUTCOMES_SQL = f"""
WITH pairs AS (
    SELECT lower(pay_system) AS pay_system, {FAILED} AS failed,
        lead(lower(pay_system)) OVER later AS next_system, lead({FAILED}) OVER later AS next_failed
    FROM payments WINDOW later AS (PARTITION BY order_id ORDER BY id))
SELECT pay_system, next_system, count(*) AS retries, count(*) FILTER (NOT next_failed) AS recovered,
    recovered / retries AS recovery_rate
FROM pairs WHERE failed AND next_system IS NOT NULL GROUP BY pay_system, next_system"""

FAILURE_STREAKS_SQL = f"""
WITH {PAYMENTS_WITH_USER_ID},
islands AS (
    SELECT *, id = max(id) OVER (PARTITION BY user_id) AS is_last,
        count(*) FILTER (NOT failed) OVER (PARTITION BY user_id ORDER BY id) AS island
    FROM owned),
streaks AS (
    SELECT user_id, count(*) AS n, min(id) AS first_id, bool_or(is_last) AS is_current
    FROM islands WHERE failed GROUP BY user_id, island)
SELECT user_id, max(n) AS longest, first(first_id ORDER BY n DESC, first_id) AS first_payment_id,
    coalesce(max(n) FILTER (is_current), 0) AS current_streak
FROM streaks GROUP BY user_id"""
