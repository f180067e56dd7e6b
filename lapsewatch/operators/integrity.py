"""Validate and enforce table definitions: types, constraints, keys and cascading deletes."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.raw_values import is_decimal, parse_as_type
from lapsewatch.functions.text import strip_accents
from lapsewatch.operators.skew import HotKeys, find_hot_keys, salted_join
from lapsewatch.sources.scratch import stage
from lapsewatch.sources.tables import Field, Table

_VALUES_PER_TASK = 500_000


class BillingTables(NamedTuple):
    """The three billing tables, related by foreign keys."""

    accounts: DataFrame
    orders: DataFrame
    payments: DataFrame


def conform_rows(rows: DataFrame, table: Table, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the column order, types and defaults of ``table``, with the ``keep`` columns first.

    Defaults apply only to missing columns. Explicit nulls are preserved and unparseable strings
    become null, for :func:`column_violations` to report. A missing generated id is not added.
    """
    input_types = dict(rows.dtypes)
    columns = []
    for field in table.fields:
        if field.name in input_types:
            columns.append(
                _cast_field(field, input_types[field.name]).alias(field.name)
            )
        elif field.nullable or field.default is not None:
            columns.append(F.lit(field.default).cast(field.type).alias(field.name))
        elif not field.generated:
            raise ValueError(
                f"{table.name}.{field.name} has no default and is not in the input"
            )
    return rows.select(*keep, *columns)


def violations(rows: DataFrame, table: Table) -> Column:
    """Return an array of ``column_name, rule`` with the first violation of each invalid value."""
    input_types = dict(rows.dtypes)
    checks = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _first_violated_rule(field, input_types[field.name]).alias("rule"),
        )
        for field in table.fields
        if field.name in input_types
    ]
    return F.filter(F.array(*checks), lambda check: check["rule"].isNotNull())


def is_well_formed(rows: DataFrame, table: Table) -> Column:
    """Return whether a row satisfies all column constraints of ``table``."""
    input_types = dict(rows.dtypes)
    input_fields = (field for field in table.fields if field.name in input_types)
    return F.coalesce(
        *(
            _first_violated_rule(field, input_types[field.name])
            for field in input_fields
        )
    ).isNull()


def column_violations(rows: DataFrame, table: Table, key: str = "row_no") -> DataFrame:
    """Return one ``key, column_name, rule`` row per value that violates a rule of ``table``."""
    return rows.filter(~is_well_formed(rows, table)).select(
        key, F.inline(violations(rows, table))
    )


def duplicate_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values in each of ``columns``, ignoring case and nulls."""
    return _value_counts(rows, columns, rows.count()).filter("n > 1")


def accent_insensitive_duplicates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the values of ``columns`` with multiple spellings that differ only by accents."""
    row_count = rows.count()
    unaccented = strip_accents(F.col("key_value")).alias("folded")
    spellings = _value_counts(rows, columns, row_count).select(
        "column_name", unaccented, "n"
    )
    return (
        _repartition_by_row_count(
            spellings, row_count * len(columns), "column_name", "folded"
        )
        .groupBy("column_name", "folded")
        .agg(F.sum("n").alias("n"), F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )


def orphan_rows(child: DataFrame, parent: DataFrame, foreign_key: str) -> DataFrame:
    """Return the rows of ``child`` whose ``foreign_key`` has no matching id in ``parent``."""
    parent_keys = parent.select(F.col("id").alias(foreign_key))
    orphans = salted_join(child, parent_keys, foreign_key, "left_anti", spread_by="id")
    return orphans.select(*child.columns)


def cascade_delete(tables: BillingTables, requests: DataFrame) -> BillingTables:
    """Return the tables after deleting each ``account_id`` and ``order_id`` in ``requests``.

    Deletes cascade from accounts to orders and from orders to payments. Only existing rows
    cascade, so an unknown id doesn't remove the orphans that reference it.
    """
    accounts, orders, payments = tables
    account_ids, order_ids = (
        requests.select(F.col(name).alias("id")).dropna().distinct()
        for name in ("account_id", "order_id")
    )
    closed_accounts = accounts.join(account_ids, "id", "left_semi").selectExpr(
        "id user_id", "true closed"
    )
    flagged_orders = salted_join(
        orders, closed_accounts, "user_id", "left", spread_by="id"
    )
    flagged_orders = flagged_orders.join(
        order_ids.withColumn("requested", F.lit(True)), "id", "left"
    )
    deleted_orders = stage(flagged_orders.filter("closed OR requested").select("id"))
    remaining_payments = salted_join(
        payments,
        deleted_orders.toDF("order_id"),
        "order_id",
        "left_anti",
        spread_by="id",
    )
    return BillingTables(
        accounts.join(account_ids, "id", "left_anti"),
        orders.join(deleted_orders, "id", "left_anti"),
        remaining_payments.select(*payments.columns),
    )


def _cast_field(field: Field, input_type: str) -> Column:
    raw = F.col(field.name)
    return (
        parse_as_type(raw, field.type)
        if input_type == "string"
        else raw.try_cast(field.type)
    )


def _first_violated_rule(field: Field, input_type: str) -> Column:
    raw = F.col(field.name)
    rule = F.when(
        raw.isNull(), F.lit(None if field.nullable else "not_null").cast("string")
    )
    if field.max_length is not None:
        rule = rule.when(F.length(raw) > field.max_length, "max_length")
    if input_type != field.type:
        is_decimal_field = field.type.startswith("decimal")
        if is_decimal_field and input_type == "string":
            rule = rule.when(~is_decimal(raw), "bad_type")
        cast_failed = _cast_field(field, input_type).isNull()
        rule = rule.when(
            cast_failed, "decimal_range" if is_decimal_field else "bad_type"
        )
    if field.allowed:
        rule = rule.when(~F.lower(raw).isin(*field.allowed), f"{field.name}_domain")
    return rule


def _value_counts(rows: DataFrame, columns: Sequence[str], size: int) -> DataFrame:
    """Count the occurrences of each value in ``columns``. ``size`` is the input row count.

    Key values are nearly all distinct, so map-side aggregation would hold a whole input split in
    memory without reducing the shuffle. Only hot keys are aggregated before the shuffle.
    """
    input_types = dict(rows.dtypes)

    def count_values(name: str) -> DataFrame:
        key = F.lower(name) if input_types[name] == "string" else F.col(name)
        keys = rows.filter(F.isnotnull(name)).select(key.alias("key"))
        is_hot = (
            find_hot_keys(keys, "key") if size > _VALUES_PER_TASK else HotKeys()
        ).holds("key")
        subsets = keys.filter(is_hot), _repartition_by_row_count(
            keys.filter(~is_hot), size, "key"
        )
        counts = reduce(
            DataFrame.union, (subset.groupBy("key").count() for subset in subsets)
        )
        return counts.selectExpr(
            f"'{name}' column_name", "string(key) key_value", "count AS n"
        )

    return reduce(DataFrame.unionByName, map(count_values, columns))


def _repartition_by_row_count(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition up to ``size`` rows by ``keys`` so each partition can be aggregated in memory.

    Spark sizes tasks by shuffle bytes, which greatly understate the hash table size of short keys.
    """
    if size <= _VALUES_PER_TASK:
        return rows
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, math.ceil(size / _VALUES_PER_TASK)), *keys
    )
