"""Validate incoming rows and append or upsert them into a table.

Incoming rows are numbered by ``row_no`` in arrival order. ``refused_signups`` and the ``reject_*``
functions return the rejected rows with their raw values and a ``reason``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import normalize_unique_key
from lapsewatch.operators.integrity import conform_rows, is_well_formed
from lapsewatch.operators.sequences import add_row_numbers
from lapsewatch.operators.skew import find_hot_keys, salted_join
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.tables import SUBSCRIBERS, Table


def append_rows(existing_df: DataFrame, new_df: DataFrame, order_by: str) -> DataFrame:
    """Append ``new_df`` to ``existing_df``, assigning consecutive ids after the current maximum."""
    max_id = existing_df.agg(F.max("id")).first()[0]
    numbered_df = add_row_numbers(
        new_df, order_by, "id", start=1 if max_id is None else max_id + 1
    )
    return existing_df.unionByName(numbered_df.select(*existing_df.columns))


def upsert_rows(existing_df: DataFrame, imports: DataFrame, table: Table) -> DataFrame:
    """Upsert the latest well-formed incoming row for each id into ``existing_df``."""
    valid_df = conform_rows(
        imports.filter(is_well_formed(imports, table)), table, keep=["row_no"]
    )
    latest_row = F.max_by(F.struct(*table.columns), "row_no").alias("row")
    latest_df = valid_df.groupBy("id").agg(latest_row).select("row.*")
    return existing_df.join(
        valid_df.select("id").distinct(), "id", "left_anti"
    ).unionByName(latest_df)


def reject_invalid_values(imports: DataFrame, table: Table) -> DataFrame:
    """Return incoming rows that are malformed for ``table``, with reason 'bad_value'."""
    return imports.filter(~is_well_formed(imports, table)).withColumn(
        "reason", F.lit("bad_value")
    )


def reject_invalid_updates(
    imports: DataFrame, table: Table, parents: DataFrame, foreign_key: str
) -> DataFrame:
    """Return rows with a 'bad_value' or a missing parent ('orphan'). Existing ids are allowed."""
    candidates = imports.filter(is_well_formed(imports, table))
    parent_ids = parents.selectExpr(f"id AS {foreign_key}")
    orphans = salted_join(
        candidates, parent_ids, foreign_key, "left_anti", spread_by="row_no"
    )
    return reject_invalid_values(imports, table).unionByName(
        orphans.withColumn("reason", F.lit("orphan"))
    )


def refused_signups(
    subscribers: DataFrame, imports: DataFrame, ignore_accents: bool = False
) -> DataFrame:
    """Return sign-ups rejected for a 'bad_value' or a duplicate username or email.

    A value is a duplicate if it matches, case-insensitively, an existing subscriber or any earlier
    well-formed sign-up, even one that is itself rejected.
    """
    well_formed = is_well_formed(imports, SUBSCRIBERS)
    key_cols = [
        normalize_unique_key(F.col(key), ignore_accents).alias(key)
        for key in ("username", "email")
    ]
    existing_keys = subscribers.select(
        F.expr("CAST(NULL AS BIGINT) AS row_no"), *key_cols
    )
    all_keys = existing_keys.unionByName(
        imports.filter(well_formed).select("row_no", *key_cols)
    )
    # Join first occurrences back on row number so that heavily duplicated values cannot skew the join.
    first_occurrences = (
        all_keys.unpivot("row_no", ["username", "email"], "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            F.min("row_no").alias("winner"),
            F.bool_or(F.isnull("row_no")).alias("stored"),
        )
        .filter("NOT stored")
        .groupBy(F.col("winner").alias("row_no"))
        .agg(
            F.expr("bool_or(column_name = 'username') AS owns_username"),
            F.expr("bool_or(column_name = 'email') AS owns_email"),
        )
    )
    reason = (
        F.when(~well_formed, "bad_value")
        .when(F.expr("owns_username IS NOT TRUE"), "username_taken")
        .when(F.expr("NOT owns_email"), "email_taken")
    )
    rejected_df = imports.join(first_occurrences, "row_no", "left").filter(
        "(owns_username AND owns_email) IS NOT TRUE"
    )
    return rejected_df.select(*imports.columns, reason.alias("reason"))


def reject_invalid_child_rows(
    imports: DataFrame,
    table: Table,
    existing_df: DataFrame,
    parents: DataFrame,
    foreign_key: str,
) -> DataFrame:
    """Return rows with a 'bad_value', a missing parent ('orphan'), or a 'duplicate' id.

    An id is a duplicate if it belongs to an existing row or to an earlier accepted incoming row.
    """
    parent_ids = parents.selectExpr(f"id AS {foreign_key}", "true AS has_parent")
    candidates = imports.filter(is_well_formed(imports, table)).select(
        "row_no", "id", foreign_key
    )
    hot_keys = find_hot_keys(imports, foreign_key)
    candidates = salted_join(
        candidates, parent_ids, foreign_key, "left", spread_by="row_no", hot=hot_keys
    )
    candidates = materialize(candidates.drop(foreign_key))
    accepted_df = (
        candidates.filter("has_parent")
        .groupBy("id")
        .agg(F.min("row_no").alias("row_no"))
        .join(existing_df.select("id"), "id", "left_anti")
    )
    rejected_df = candidates.join(accepted_df, "row_no", "left_anti")
    reasons = rejected_df.selectExpr(
        "row_no", "IF(has_parent, 'duplicate', 'orphan') AS reason"
    )
    return reject_invalid_values(imports, table).unionByName(
        imports.join(reasons, "row_no")
    )
