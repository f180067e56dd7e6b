"""Hot key detection and salted joins for skewed data.

Typical hot keys are a guest account, a recurring top-up order or a placeholder email. They are
detected by sampling, which affects only partitioning: join results are exact for any sample.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.sources.scratch import stage_with_metrics

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5
_MIN_HOT_ROWS = 200
_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 20_000
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a key and the number of salt buckets the most frequent one needs.

    Values are stored as hashes, so a key may be of any type and length, or null.
    """

    hashes: tuple[int, ...] = ()
    pieces: int = 1

    def holds(self, key: str) -> Column:
        """Return a boolean column that is true where ``key`` has a hot value."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return (
            F.expr(f"xxhash64(`{key}`) IN ({hash_literals})")
            if hash_literals
            else F.lit(False)
        )


def get_split_count(df: DataFrame) -> int:
    """Return the number of equal splits that keeps each well below a shuffle partition's size."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(_SPLITS_PER_PARTITION * num_partitions, _MAX_SPLITS)


def sample_for_estimation(df: DataFrame) -> DataFrame:
    """Return a fixed-seed sample for estimating the data distribution."""
    return df.sample(fraction=_SAMPLE_FRACTION, seed=0)


def find_hot_keys(
    df: DataFrame, key: str, derive: Callable[[DataFrame], DataFrame] | None = None
) -> HotKeys:
    """Find the values of ``key`` with more rows than one split; the split count bounds their number.

    If the key is expensive to compute, pass ``derive`` to add it to the sampled rows only.
    """
    num_splits = get_split_count(df)
    sample = (
        derive(sample_for_estimation(df))
        if derive
        else sample_for_estimation(df.select(key))
    )
    counts = (
        sample.select(F.xxhash64(key).alias("hash"))
        .rollup("hash")
        .agg(F.count("*").alias("n"), F.grouping("hash").alias("is_total"))
        .orderBy(F.desc("n"))
        .take(num_splits + 1)
    )
    sample_size = counts[0].n if counts else 0
    threshold = max(_MIN_SAMPLED_ROWS, sample_size / num_splits)
    hot_counts = [row for row in counts if not row.is_total and row.n > threshold]
    if not hot_counts:
        return HotKeys()
    return HotKeys(
        tuple(row.hash for row in hot_counts),
        math.ceil(num_splits * hot_counts[0].n / sample_size),
    )


def stage_with_hot_keys(
    counts: DataFrame, key: str, count_col: str, total_rows: int
) -> tuple[DataFrame, HotKeys]:
    """Stage a table of row counts per ``key`` and return it with its hot keys.

    ``count_col`` holds each key's count out of ``total_rows``. This avoids sampling in jobs that
    already count their keys.
    """
    num_splits = get_split_count(counts)
    is_hot = F.col(count_col) > max(_MIN_HOT_ROWS, total_rows / num_splits)
    metrics = F.collect_set(F.when(is_hot, F.xxhash64(key))), F.max(count_col)
    staged, (hashes, max_count) = stage_with_metrics(counts, *metrics)
    if not hashes:
        return staged, HotKeys()
    return staged, HotKeys(
        tuple(sorted(hashes)), math.ceil(num_splits * max_count / total_rows)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has few rows per ``key``, salting the hot keys.

    Rows with a hot key are salted with a hash of ``spread_by``, a column that distinguishes them,
    and only their lookup rows are replicated to every salt bucket. Pass ``hot`` if the hot keys
    are known or are cheaper to detect from another table. A lookup table within the session's
    broadcast threshold is broadcast instead, which avoids both the shuffle and hot key detection.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup rows")
    if _fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    hot = hot or find_hot_keys(df, key)
    if not hot.hashes:
        return df.join(lookup, key, how)
    if dict(df.dtypes)[key] != dict(lookup.dtypes)[key]:
        common_type = df.select(key).union(lookup.select(key)).schema[key].dataType
        df, lookup = (
            side.withColumn(key, F.col(key).cast(common_type)) for side in (df, lookup)
        )
        return salted_join(df, lookup, key, how, spread_by=spread_by)
    num_buckets = F.when(hot.holds(key), hot.pieces).otherwise(1)
    salted = df.withColumn(
        _SALT, F.pmod(F.xxhash64(spread_by), num_buckets).cast("int")
    )
    replicated = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [key, _SALT], how).drop(_SALT)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
