"""Hash bucketing, so that a small batch scans only the relevant part of a table.

A table with a bucket key stores each row with the hash bucket of that key, sorted by bucket and
written in small Parquet pages. Filtering on a batch's buckets then skips the other pages using
their statistics. This prunes as finely as thousands of partition directories would, without the
small files problem.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

BUCKET = "bucket"

_NUM_BUCKETS = 4096
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 64,
    "parquet.page.size.row.check.min": 64,
}
_MAX_RANGES = 64


def collect_buckets(key: str) -> Column:
    """Aggregate the distinct bucket IDs of ``key`` into a space-separated string."""
    return F.array_join(F.collect_set(_bucket_id(key)), " ")


def in_buckets(bucket_ids: str) -> Column:
    """Build a filter for the buckets from :func:`collect_buckets`. It may match extra buckets."""
    return covering_range_filter(BUCKET, map(int, bucket_ids.split()))


def covering_range_filter(column: str, values: Iterable[int]) -> Column:
    """Build a filter of a few ranges that covers all ``values`` and excludes the widest gaps."""
    values = sorted(set(values))
    if not values:
        return F.lit(False)
    gaps = [(low, high) for low, high in pairwise(values) if high > low + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [values[0], *(bound for gap in widest_gaps for bound in gap), values[-1]]
    ranges = zip(bounds[::2], bounds[1::2])
    return F.expr(
        " OR ".join(f"{column} >= {low} AND {column} <= {high}" for low, high in ranges)
    )


def bucketed_writer(
    df: DataFrame, key: str | None, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer for ``df``, sorted by the hash bucket of ``key`` if one is given."""
    if key is None:
        return df.write.partitionBy(*partition_by)
    sorted_df = df.withColumn(BUCKET, _bucket_id(key)).sortWithinPartitions(
        *partition_by, BUCKET
    )
    return sorted_df.write.partitionBy(*partition_by).options(**_SMALL_PAGE_OPTIONS)


def _bucket_id(key: str) -> Column:
    return F.expr(f"int(pmod(xxhash64({key}), {_NUM_BUCKETS}))")
