"""DuckDB SQL equivalents of :mod:`lapsewatch.queries.mailing_list` with dry-run defaults."""

from lapsewatch.queries.shared_sql import ACCEPTED, DOMAIN, DUE, NOW, SENDABLE, due_at

REMINDER_FORECAST_SQL = f"""
WITH runs AS (SELECT {NOW} + 86400 * k AS as_of FROM range(30) t(k)),
jobs AS (
    SELECT *, as_of = min(as_of) OVER (PARTITION BY id) AS is_first
    FROM runs JOIN subscribers ON {due_at("as_of")}),
totals AS (
    SELECT as_of, count(id) AS due, count(*) FILTER (checked AND valid) AS known_valid,
        count(*) FILTER (NOT checked) AS unchecked,
        count(*) FILTER (is_first AND NOT checked) AS checks
    FROM runs LEFT JOIN jobs USING (as_of) GROUP BY as_of)
SELECT *, (sum(checks) OVER (ORDER BY as_of))::BIGINT AS budget FROM totals"""

VALIDATION_POLICY_COSTS_SQL = f"""
WITH {DUE}
SELECT 'check_all' AS policy, count(*) FILTER (NOT checked) AS spent,
    count(*) FILTER ({SENDABLE}) AS sent, 0::BIGINT AS bad_sends
FROM due
UNION ALL
SELECT 'trust_confirmed', count(*) FILTER (NOT checked AND NOT confirmed),
    count(*) FILTER (CASE WHEN checked THEN valid ELSE confirmed OR {ACCEPTED} END),
    count(*) FILTER (NOT checked AND confirmed AND NOT {ACCEPTED})
FROM due
UNION ALL
SELECT 'never_check', 0, count(*) FILTER (valid OR NOT checked),
    count(*) FILTER (NOT checked AND NOT {ACCEPTED})
FROM due"""

SUBSCRIBER_BREAKDOWN_SQL = f"""
WITH states AS (
    SELECT confirmed AS a, checked AS b, valid AS c,
        CASE WHEN coalesce(validts, 0) <= 0 THEN 'none' WHEN validts <= {NOW} THEN 'expired'
            WHEN {due_at()} THEN 'due' ELSE 'active' END AS s
    FROM subscribers)
SELECT coalesce(s, 'ALL') AS state, coalesce(a::VARCHAR, 'ALL') AS confirmed,
    coalesce(b::VARCHAR, 'ALL') AS checked, coalesce(c::VARCHAR, 'ALL') AS valid,
    count(*) AS subscribers
FROM states GROUP BY CUBE (s, a, b, c) HAVING count(*) > 0"""

DOMAIN_DELIVERABILITY_SQL = f"""
WITH addresses AS (SELECT *, {DOMAIN} AS domain FROM subscribers),
quality AS (
    SELECT domain, count(*) AS addresses, count(*) FILTER (checked) AS checked_addresses,
        avg(valid::INT) FILTER (checked) AS valid_rate
    FROM addresses GROUP BY domain),
traffic AS (
    SELECT domain, count(*) AS n, avg(coalesce(status = 'sent', false)::INT) AS sent_rate
    FROM (SELECT DISTINCT * FROM delivery_receipts) JOIN addresses ON id = subscriber_id
    GROUP BY domain)
SELECT quality.*, coalesce(n, 0) AS attempts, sent_rate
FROM quality LEFT JOIN traffic USING (domain)"""

# DuckDB computes edit distance on bytes, so first map each pair to single-byte characters.
DOMAIN_TYPO_SUGGESTIONS_SQL = f"""
WITH addresses AS (SELECT *, {DOMAIN} AS domain FROM subscribers),
sizes AS (
    SELECT domain, count(*) AS n, 100 * count(*) >= (SELECT count(*) FROM subscribers) AS common
    FROM addresses WHERE domain <> '' GROUP BY domain),
pairs AS (
    SELECT rare.domain, big.domain AS suggestion, big.n,
        list_distinct(string_split(rare.domain || big.domain, '')) AS letters
    FROM sizes rare JOIN sizes big ON big.common AND NOT rare.common),
alphabets AS (
    SELECT *, array_to_string(letters, '') AS wide,
        array_to_string([chr(i::INT) FOR i IN range(1, len(letters) + 1)], '') AS narrow
    FROM pairs),
nearest AS (
    SELECT domain, suggestion,
        levenshtein(translate(domain, wide, narrow), translate(suggestion, wide, narrow))::INT
            AS distance
    FROM alphabets
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY distance, n DESC, suggestion) = 1)
SELECT id, domain, suggestion, distance
FROM addresses JOIN nearest USING (domain) WHERE NOT checked AND distance <= 2"""
