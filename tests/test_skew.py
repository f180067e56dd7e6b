"""Test that operators that split hot keys return the same rows as a plain join or window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsewatch.operators import integrity, jobs, sequences
from lapsewatch.operators.sequences import (
    last_preceding,
    add_row_numbers,
    sum_preceding,
)
from lapsewatch.operators.skew import find_hot_keys, salted_join
from lapsewatch.queries import operations, operations_sql
from tests.support import assert_matches_sql, to_multiset, settings

UNOPTIMIZED_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where a third have key 1 and a fifth key 2, with ids across the 64-bit range."""
    return spark.range(30_000).selectExpr(
        "xxhash64(id) AS id",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 10 < 3 THEN 2 ELSE id % 997 END AS key",
        "IF(id % 7 = 0, NULL, id % 11 - 5) AS value",
        "IF(id % 4001 = 0, id, NULL) AS rare",
    )


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("key", "expected"), [("key", {1, 2}), ("rare", {None}), ("id", set())]
)
def test_detects_hot_keys(skewed, key, expected):
    hot_rows = skewed.filter(find_hot_keys(skewed, key).holds(key))
    assert {value for (value,) in hot_rows.select(key).distinct().collect()} == expected


def test_salted_join_supports_mixed_int_and_bigint_keys(spark, skewed):
    lookup = spark.range(5).selectExpr("CAST(id AS int) AS key")
    with settings(spark, UNOPTIMIZED_SHUFFLE_CONF):
        joined = salted_join(skewed, lookup, "key", spread_by="id")
    assert to_multiset(joined) == to_multiset(skewed.join(lookup, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    df = skewed.withColumn("key", F.expr("IF(value > 3, NULL, key)"))
    lookup = spark.range(1, 900, 2).selectExpr("id AS key", "id * 10 AS looked_up")
    with settings(spark, UNOPTIMIZED_SHUFFLE_CONF):
        joined = salted_join(df, lookup, "key", how, spread_by="id")
    assert to_multiset(
        salted_join(df, lookup, "key", how, spread_by="id")
    ) == to_multiset(joined)
    assert to_multiset(joined) == to_multiset(df.join(lookup, "key", how))


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, "key", "full", spread_by="id")


def test_hot_keys_are_split_across_partitions(spark, skewed):
    with settings(spark, UNOPTIMIZED_SHUFFLE_CONF):
        lookup = spark.range(1000).toDF("key")
        assert get_max_partition_fraction(skewed.join(lookup, "key")) > 0.33
        assert (
            get_max_partition_fraction(
                salted_join(skewed, lookup, "key", spread_by="id")
            )
            < 0.16
        )
        summed = sum_preceding(skewed, "key", "id", F.col("value"), "total")
        assert get_max_partition_fraction(summed.filter("total IS NOT NULL")) < 0.16


@pytest.mark.parametrize("column", ["value", "rare"])
def test_running_aggregates_span_range_boundaries(skewed, column):
    value = F.col(column)
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = sum_preceding(skewed, "key", "id", value, "figure")
    assert to_multiset(summed) == to_multiset(
        skewed.withColumn("figure", F.sum(value).over(window))
    )
    last_values = last_preceding(skewed, "key", "id", value, "figure")
    assert to_multiset(last_values) == to_multiset(
        skewed.withColumn("figure", F.last(value, True).over(window))
    )


@pytest.mark.parametrize("ids", ["xxhash64(id)", "9223372036854775807 - id", "id * id"])
def test_rows_are_numbered_without_gaps(spark, ids):
    df = spark.range(5000).selectExpr(f"{ids} AS id")
    numbered = sorted(add_row_numbers(df, "id", "n", start=2**40).collect())
    assert [row.n for row in numbered] == list(range(2**40, 2**40 + 5000))


def test_range_summaries_above_broadcast_limit_are_joined(skewed, monkeypatch):
    monkeypatch.setattr(sequences, "_MAX_BROADCAST_SUMMARIES", 0)
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = sum_preceding(skewed, "key", "id", F.col("value"), "total")
    assert to_multiset(summed) == to_multiset(
        skewed.withColumn("total", F.sum("value").over(window))
    )


def test_runs_above_broadcast_limit_are_joined(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(jobs, "_MAX_BROADCAST_RUNS", 0)
    with settings(spark, UNOPTIMIZED_SHUFFLE_CONF):
        missed = operations.missed_reminders(spark, awkward_dir)
        assert_matches_sql(missed, awkward_dir, operations_sql.MISSED_REMINDERS_SQL)


def test_duplicate_keys_limits_values_per_task(spark, monkeypatch):
    monkeypatch.setattr(integrity, "_VALUES_PER_TASK", 2000)
    df = spark.range(30_000).selectExpr(
        "IF(id < 20000, id div 2, IF(id < 29000, -1, NULL)) id"
    )
    duplicates = integrity.duplicate_keys(df, ["id"])
    assert to_multiset(duplicates) == to_multiset(
        [("id", "-1", 9000), *(("id", str(n), 2) for n in range(10_000))]
    )
    assert get_max_partition_fraction(duplicates) * 10_001 <= 2000


def test_accent_insensitive_duplicates_limits_values_per_task(spark, monkeypatch):
    monkeypatch.setattr(integrity, "_VALUES_PER_TASK", 2000)
    name_expr = "IF(id < 20000, IF(id % 2 = 0, 'e', 'É') || (id div 2), 'E0') AS name"
    duplicates = integrity.accent_insensitive_duplicates(
        spark.range(30_000).selectExpr(name_expr), ["name"]
    )
    assert to_multiset(duplicates) == to_multiset(
        ("name", f"e{n}", 2 if n else 10_002, 2) for n in range(10_000)
    )
    assert get_max_partition_fraction(duplicates) * 10_000 <= 2000
