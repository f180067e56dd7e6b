from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.copies import replicate_rows
from lapsewatch.llm.frames import document_key
from tests.support import settings

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def with_copy_counts(docs, copies_expr):
    row_counts = (
        docs.select(document_key()).groupBy("doc").agg(F.count("*").alias("n_rows"))
    )
    return row_counts.withColumn("copies", F.expr(copies_expr))


@pytest.mark.parametrize("copies", [0, 1, 1000, 1700])
def test_distributes_hot_key_copies_across_tasks(spark, copies):
    docs = spark.range(0, 3000, 1, 24).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'the same' AS text", "id AS origin"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        replicated = replicate_rows(
            docs, with_copy_counts(docs, f"IF(n_rows > 1, {copies}, doc.doc_id % 3)")
        )
        assert replicated.columns == docs.columns
        replicated = replicated.withColumn("task", F.spark_partition_id()).collect()

    counts_by_origin = Counter(row.origin for row in replicated)
    hot_key_counts = [counts_by_origin[origin] for origin in range(0, 3000, 3)]
    assert (
        sum(hot_key_counts) == copies and max(hot_key_counts) - min(hot_key_counts) <= 1
    )
    assert all(
        counts_by_origin[origin] == origin % 3 for origin in range(3000) if origin % 3
    )
    counts_by_task = Counter(row.task for row in replicated if row.doc_id is None)
    assert max(counts_by_task.values(), default=0) <= max(copies / 2, 1)


def test_skips_sort_for_unique_rows(spark):
    docs = spark.range(10).selectExpr("id AS doc_id", "'a' AS text")
    replicated = replicate_rows(docs, with_copy_counts(docs, "doc.doc_id % 2"))
    assert sorted(row.doc_id for row in replicated.collect()) == [1, 3, 5, 7, 9]
    assert "Sort" not in replicated._jdf.queryExecution().executedPlan().toString()
