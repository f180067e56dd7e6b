"""Row replication from per-document copy counts.

Copy counts are keyed by :func:`~lapsewatch.llm.frames.document_key`, which duplicate rows share.
They are attached to the rows in one join, without a sort. Row numbers are assigned only where the
copies do not divide evenly among duplicates, and per input partition, so a heavily duplicated row
is never concentrated in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.frames import document_key, settle, row_struct
from lapsewatch.operators.skew import HotKeys, salted_join, stage_with_hot_keys
from lapsewatch.sources.scratch import stage_with_metrics

_UNEVEN_COPIES_CONDITION = "copies % n_rows <> 0"


def replicate_rows(
    docs: DataFrame, copy_counts: DataFrame, *content_cols: str
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, as many times as :func:`allocate_copies` assigns.

    ``content_cols`` lists the columns besides the text used to build the keys of ``copy_counts``.
    """
    allocated_df = allocate_copies(
        docs.select(document_key(*content_cols), row_struct()), copy_counts
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return allocated_df.filter("copies > 0").select("row", copy_number).select("row.*")


def allocate_copies(df: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Join ``df`` to ``copy_counts`` on ``doc`` and divide each key's ``copies`` among its rows.

    ``copy_counts`` has one row per key, with the number of rows for that key in ``n_rows``. Their
    allocations differ by at most one, and which rows get the extra copy is arbitrary.
    """
    metrics = (
        F.sum("n_rows"),
        F.count_if(F.col("n_rows") > 1),
        F.count_if(F.expr(_UNEVEN_COPIES_CONDITION)),
    )
    copy_counts, (total_rows, num_duplicate_keys, num_uneven_keys) = stage_with_metrics(
        copy_counts, *metrics
    )
    hot_keys = HotKeys()
    if num_duplicate_keys:
        _, hot_keys = stage_with_hot_keys(
            copy_counts.filter("n_rows > 1"), "doc", "n_rows", total_rows
        )
    df = df.withColumn("origin", F.spark_partition_id())

    def join_copy_counts(condition: str) -> DataFrame:
        lookup_df = copy_counts.filter(condition).hint("shuffle_hash")
        return salted_join(df, lookup_df, "doc", spread_by="origin", hot=hot_keys)

    joined_df = join_copy_counts(f"NOT ({_UNEVEN_COPIES_CONDITION})").withColumn(
        "row_no", F.col("n_rows")
    )
    if num_uneven_keys:
        joined_df = joined_df.unionByName(
            _with_row_number(settle(join_copy_counts(_UNEVEN_COPIES_CONDITION)))
        )
    copies_per_row = F.expr("(copies + n_rows - row_no) DIV n_rows")
    return joined_df.withColumn("copies", copies_per_row).drop(
        "origin", "row_no", "n_rows"
    )


def _with_row_number(df: DataFrame) -> DataFrame:
    """Add ``row_no``, a 1-based row number within each ``doc``, ordered by ``origin``."""
    keys = ["doc", "origin"]
    offset = F.sum("count").over(Window.partitionBy("doc").orderBy("origin")) - F.col(
        "count"
    )
    offsets_df = df.groupBy(*keys).count().select(*keys, offset.alias("before"))
    local_row_no = F.row_number().over(Window.partitionBy(*keys).orderBy("origin"))
    return (
        df.join(offsets_df, keys)
        .withColumn("row_no", F.col("before") + local_row_no)
        .drop("before")
    )
