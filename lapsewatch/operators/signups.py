"""Resolve unique key conflicts between sign-ups that share a username or email."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import normalize_unique_key
from lapsewatch.operators.components import connected_components
from lapsewatch.operators.sequences import sum_preceding
from lapsewatch.operators.skew import HotKeys, find_hot_keys, salted_join
from lapsewatch.sources.scratch import stage, stage_with_metrics

CHUNK_ROWS = 200_000

_KEYS = ("username", "email")


def conflict_clusters(signups: DataFrame) -> DataFrame:
    """Assign each sign-up to a cluster of rows transitively linked by a shared username or email.

    Keys are compared case-insensitively. ``cluster_no`` is the lowest ``row_no`` in the cluster.
    """
    return signups.join(
        _find_connected_components(_normalize_keys(signups, "row_no")), "row_no", "left"
    ).selectExpr(
        "row_no",
        "coalesce(cluster_no, row_no) AS cluster_no",
        "coalesce(n, 1) AS cluster_size",
    )


def insert_in_arrival_order(
    subscribers: DataFrame,
    signups: DataFrame,
    ignore_accents: bool = False,
    slab_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return each sign-up's ``outcome`` as if rows were inserted sequentially in ``row_no`` order.

    The outcome is 'incomplete', 'username_taken', 'email_taken' or 'inserted'. Keys are compared
    case-insensitively. A rejected row does not reserve its keys, so an outcome can depend on a
    chain of earlier rows. Each task holds at most ``slab_rows`` rows of such a chain.
    """
    incoming = stage(_normalize_keys(signups, "row_no", ignore_accents))
    existing = _normalize_keys(subscribers, "id", ignore_accents)
    hot_keys = {key: find_hot_keys(incoming, key) for key in _KEYS}
    for key in _KEYS:
        existing_keys = existing.selectExpr(key, f"true AS {key}_stored").distinct()
        incoming = salted_join(
            incoming, existing_keys, key, "left", spread_by="row_no", hot=hot_keys[key]
        )
    incoming = stage(incoming)

    unmatched = incoming.filter("username_stored IS NULL AND email_stored IS NULL")
    candidates = _prune_certain_rejects(
        unmatched.select("row_no", *_KEYS).dropna(), hot_keys
    )
    owners = _resolve_conflicts(candidates, hot_keys, slab_rows).selectExpr(
        "username", "row_no AS holder"
    )
    with_owner = salted_join(
        incoming,
        owners,
        "username",
        "left",
        spread_by="row_no",
        hot=hot_keys["username"],
    )
    outcome_expr = """
        CASE WHEN username IS NULL OR email IS NULL THEN 'incomplete'
             WHEN holder = row_no THEN 'inserted'
             WHEN username_stored OR holder < row_no THEN 'username_taken'
             ELSE 'email_taken'
        END AS outcome
    """
    return with_owner.selectExpr("row_no", outcome_expr)


def with_matching_subscriber_id(
    signups: DataFrame, subscribers: DataFrame, ignore_accents: bool
) -> DataFrame:
    """Return ``row_no``, ``outcome`` and the matching ``subscriber_id`` for processed sign-ups.

    Rows match on email if the outcome is 'email_taken' and on username otherwise. The lowest
    matching id is used, so an inserted row gets its own id. A 'bad_value' row gets null.
    """
    join_key_expr = """
        CASE outcome WHEN 'bad_value' THEN NULL WHEN 'email_taken' THEN 'e' || email
                     ELSE 'u' || username END AS claim
    """
    keyed_signups = signups.withColumns(
        {key: normalize_unique_key(F.col(key), ignore_accents) for key in _KEYS}
    )
    keyed_signups = stage(keyed_signups.selectExpr("row_no", "outcome", join_key_expr))
    subscriber_keys = _explode_keys(_normalize_keys(subscribers, "id", ignore_accents))
    id_lookup = subscriber_keys.groupBy("claim").agg(F.min("id").alias("subscriber_id"))
    return salted_join(
        keyed_signups, id_lookup, "claim", "left", spread_by="row_no"
    ).drop("claim")


def _find_connected_components(df: DataFrame) -> DataFrame:
    """Return ``cluster_no`` and cluster size ``n`` for each ``row_no`` that shares a key value.

    Each row is linked only to the first row with its username and the first with its email, so a
    value shared by n rows produces n edges instead of n squared.
    """
    row_keys = _explode_keys(df)
    key_stats = row_keys.groupBy("claim").agg(
        F.min("row_no").alias("first"), F.count("*").alias("n")
    )
    matches = salted_join(
        row_keys, stage(key_stats.filter("n > 1")), "claim", spread_by="row_no"
    )
    edges = stage(
        matches.groupBy("row_no").agg(F.expr("min(first) a"), F.expr("max(first) b"))
    )

    labels = connected_components(edges).withColumnRenamed("node", "a")
    members = salted_join(edges, labels, "a", "left", spread_by="row_no")
    members = stage(members.select("row_no", F.coalesce("label", "a").alias("label")))
    clusters = members.groupBy("label").agg(
        F.expr("min(row_no) cluster_no"), F.expr("count(*) n")
    )
    return salted_join(members, clusters, "label", spread_by="row_no").drop("label")


def _prune_certain_rejects(
    candidates: DataFrame, hot_keys: dict[str, HotKeys]
) -> DataFrame:
    """Drop rows that are guaranteed to be rejected, which reduces skew on hot keys.

    If a row is the first to use one of its key values, its other value ends up taken, either by
    that row or by an earlier one. Every later row with that other value must be rejected.
    """
    for key, other_key in (_KEYS[::-1], _KEYS):
        first_rows = candidates.groupBy(other_key).agg(
            F.min(F.struct("row_no", key)).alias("first")
        )
        cutoffs = first_rows.groupBy(f"first.{key}").agg(
            F.min("first.row_no").alias("taken_after")
        )
        with_cutoff = salted_join(
            candidates, cutoffs, key, "left", spread_by="row_no", hot=hot_keys[key]
        )
        candidates = stage(
            with_cutoff.filter("(row_no > taken_after) IS NOT TRUE").drop("taken_after")
        )
    return candidates


def _resolve_conflicts(
    candidates: DataFrame, hot_keys: dict[str, HotKeys], slab_rows: int
) -> DataFrame:
    """Return the accepted rows, replaying clusters in parallel in chunks of ``slab_rows`` rows."""
    clustered = stage(
        candidates.join(_find_connected_components(candidates), "row_no", "left")
    )
    conflicting = clustered.filter("cluster_no IS NOT NULL")
    ranked = sum_preceding(conflicting, "cluster_no", "row_no", F.lit(1), "earlier")
    chunked = ranked.withColumn("slab", F.expr(f"coalesce(earlier, 0) DIV {slab_rows}"))
    chunked, (last_chunk_no,) = stage_with_metrics(
        chunked, F.coalesce(F.max("slab"), F.lit(0))
    )

    accepted = stage(_replay_inserts(chunked.filter("slab = 0")))
    for chunk_no in range(1, last_chunk_no + 1):
        chunk = chunked.filter(F.col("slab") == chunk_no)
        for key in _KEYS:
            accepted_keys = accepted.select(key)
            chunk = salted_join(
                chunk,
                accepted_keys,
                key,
                "left_anti",
                spread_by="row_no",
                hot=hot_keys[key],
            )
        accepted = accepted.union(stage(_replay_inserts(chunk)))
    return accepted.union(
        clustered.filter("cluster_no IS NULL").select(*accepted.columns)
    )


def _replay_inserts(clustered: DataFrame) -> DataFrame:
    df = clustered.select("cluster_no", "row_no", *_KEYS).repartition("cluster_no")
    df = df.sortWithinPartitions("cluster_no", "row_no")
    return df.mapInArrow(_accept_in_order, df.schema).drop("cluster_no")


def _accept_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_cluster = None
    usernames = set()
    emails = set()
    for batch in batches:
        accepted_mask = []
        for row in batch.to_pylist():
            if row["cluster_no"] != current_cluster:
                current_cluster = row["cluster_no"]
                usernames = set()
                emails = set()
            accepted_mask.append(
                row["username"] not in usernames and row["email"] not in emails
            )
            if accepted_mask[-1]:
                usernames.add(row["username"])
                emails.add(row["email"])
        yield batch.filter(pa.array(accepted_mask, pa.bool_()))


def _normalize_keys(
    df: DataFrame, id_col: str, ignore_accents: bool = False
) -> DataFrame:
    return df.select(
        id_col,
        *(normalize_unique_key(F.col(k), ignore_accents).alias(k) for k in _KEYS),
    )


def _explode_keys(df: DataFrame) -> DataFrame:
    """Return one row per non-null key value, prefixed so usernames and emails cannot collide."""
    prefixed_keys = F.expr("explode(array('u' || username, 'e' || email))")
    return df.withColumn("claim", prefixed_keys).drop(*_KEYS).dropna()
