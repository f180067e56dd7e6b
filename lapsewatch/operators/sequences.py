"""Compute running aggregates over ordered rows without sorting a large group in one task.

A large group is range-partitioned at quantiles of its order column. Each range is windowed
separately, then merged with one summary row holding the aggregate of all preceding ranges. The
order column must be numeric and unique within a group. Neither it nor the key may be null.

Grouped aggregates read their input more than once, so stage it if it is expensive to compute.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_split_count,
    sample_for_estimation,
)
from lapsewatch.sources.scratch import stage_and_count

_RANGE = "_range"
_CARRIED = "_carried"
_MAX_BROADCAST_SUMMARIES = 100_000


def add_row_numbers(
    rows: DataFrame, order: str, name: str, start: int = 1
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers from ``start``, by ascending ``order``."""
    return add_row_numbers_and_count(rows, order, name, start)[0]


def add_row_numbers_and_count(
    rows: DataFrame, order: str, name: str, start: int
) -> tuple[DataFrame, int]:
    """Return the result of :func:`add_row_numbers` and the row count, computing the input once."""
    rows, row_count = stage_and_count(rows)
    boundaries = _range_boundaries(rows, order)
    bucketed = _with_range_id(rows, order, boundaries)
    range_sizes = dict(bucketed.groupBy(_RANGE).count().collect())
    offsets = accumulate(
        (range_sizes.get(index, 0) for index in range(len(boundaries))),
        initial=start - 1,
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[{_RANGE}]")
    local_row_number = F.row_number().over(Window.partitionBy(_RANGE).orderBy(order))
    return bucketed.withColumn(name, offset + local_row_number).drop(_RANGE), row_count


def sum_preceding(
    rows: DataFrame,
    key: str,
    order: str,
    value: Column,
    name: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same ``key``; null for the first row."""
    return _aggregate_preceding(
        rows,
        key,
        order,
        value,
        name,
        fold=F.sum,
        summary=F.sum(value),
        merge=lambda local_sum, prefix_sum: F.coalesce(
            local_sum + prefix_sum, local_sum, prefix_sum
        ),
        shaped_like=rows,
        hot=hot,
    )


def last_preceding(
    rows: DataFrame,
    key: str,
    order: str,
    value: Column,
    name: str,
    shaped_like: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` among preceding rows with the same ``key``.

    ``shaped_like`` is a cheaper DataFrame with similar key and order values, used to estimate
    range boundaries. Exact duplicate rows are allowed and are ordered consecutively.
    """
    return _aggregate_preceding(
        rows,
        key,
        order,
        value,
        name,
        fold=lambda column: F.last(column, ignorenulls=True),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col(order))),
        merge=F.coalesce,
        shaped_like=rows if shaped_like is None else shaped_like,
        hot=hot,
    )


def _aggregate_preceding(
    rows: DataFrame,
    key: str,
    order: str,
    value: Column,
    name: str,
    *,
    fold: Callable[[Column], Column],
    summary: Column,
    merge: Callable[[Column, Column], Column],
    shaped_like: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    hot = hot or find_hot_keys(shaped_like, key)
    if not hot.hashes:
        return rows.withColumn(
            name, fold(value).over(_preceding_rows_window([key], order))
        )

    is_hot = hot.holds(key)
    boundaries = _range_boundaries(
        sample_for_estimation(shaped_like.filter(is_hot).select(order)), order
    )
    bucketed = _with_range_id(rows, order, boundaries)
    bucketed = bucketed.withColumn(_RANGE, F.when(is_hot, F.col(_RANGE)).otherwise(0))
    prefix_aggregates = (
        bucketed.filter(is_hot)
        .groupBy(key, _RANGE)
        .agg(summary.alias(_CARRIED))
        .withColumn(
            _CARRIED, fold(F.col(_CARRIED)).over(_preceding_rows_window([key], _RANGE))
        )
    )
    if len(hot.hashes) * (len(boundaries) + 1) <= _MAX_BROADCAST_SUMMARIES:
        prefix_aggregates = F.broadcast(prefix_aggregates)
    return (
        bucketed.withColumn(
            name, fold(value).over(_preceding_rows_window([key, _RANGE], order))
        )
        .join(prefix_aggregates, [key, _RANGE], "left")
        .select(*rows.columns, merge(F.col(name), F.col(_CARRIED)).alias(name))
    )


def _preceding_rows_window(partition_by: list[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_boundaries(rows: DataFrame, order: str) -> list[float]:
    range_count = get_split_count(rows)
    probabilities = [index / range_count for index in range(1, range_count)]
    return sorted(
        set(rows.approxQuantile(order, probabilities, 0.25 / range_count))
    ) or [0.0]


def _with_range_id(rows: DataFrame, order: str, boundaries: list[float]) -> DataFrame:
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol=_RANGE).transform(
        rows
    )
    return bucketed.withColumn(_RANGE, F.col(_RANGE).cast("int"))
