from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle

import numpy as np
import pytest

from lapsewatch.llm import cube, queries
from lapsewatch.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    read_sample_table,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]


def assert_balanced(plan_rows, input_rows):
    sizes = defaultdict(int)
    for _, text, source in input_rows:
        sizes[source] += len(split_words(text))
    actual = [(row.doc_id, row.size, row.source, row.source_size) for row in plan_rows]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, len(split_words(text)), source, sizes[source])
        for doc_id, text, source in input_rows
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        epochs = target / sizes[source] if sizes[source] else 0
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(abs(row.copies - epochs) < 1 for row in source_rows)
        assert all(row.taken == row.copies * row.size for row in source_rows)
        max_size = max(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= max_size / 2 + 0.01
        )
        assert (
            abs(sum(row.copies for row in source_rows) - epochs * len(source_rows)) <= 2
        )


def test_job_meets_all_source_targets(spark, sample_dir):
    rows = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_sample_table(sample_dir, "documents")
    ]
    assert_balanced(queries.source_mix(spark, sample_dir).collect(), rows)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 9, 60) ** 3
    probabilities = rng.random(60)
    results = np.array(
        [cube.run_flight_phase(probabilities, sizes, rng) for _ in range(300)]
    )
    assert cube.is_fractional(results).sum(axis=1).max() <= 2
    assert results.sum(axis=1) == pytest.approx(probabilities.sum())
    assert results @ sizes == pytest.approx(probabilities @ sizes)
    assert results.mean(axis=0) == pytest.approx(probabilities, abs=0.11)


@pytest.mark.parametrize("sizes", [[0] * 70, [5] * 70, [1000] + [5] * 9, [3], []])
def test_flight_phase_terminates_on_degenerate_sizes(sizes):
    result = cube.run_flight_phase(
        np.full(len(sizes), 0.3), np.array(sizes), np.random.default_rng(0)
    )
    assert cube.is_fractional(result).sum() <= 2 and result @ sizes == pytest.approx(
        0.3 * sum(sizes)
    )


def test_balanced_sample_meets_target_with_oversized_document():
    sizes = np.array([6000, *range(10, 810, 20)])
    for seed in range(10):
        sample = cube.draw_balanced_sample(
            np.full(len(sizes), 0.3), sizes, np.random.default_rng(seed), 30
        )
        assert sample @ sizes == pytest.approx(0.3 * sizes.sum(), abs=30)


@pytest.mark.usefixtures("no_broadcasts")
def test_balances_edge_case_rows_and_skewed_source_across_block_levels(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + n, "w " * (n * n % 37), "hot" if n % 3 else "Zé😀b"[n % 4])
        for n in range(450)
    ]
    rows += [(9, "a b c", "hot")] * 5 + [
        (9, "a b c", "b"),
        (None, "a b", "b"),
        (10, None, ""),
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    mix_config = replace(queries.TRAINING_MIX, block_rows=16)
    plan_rows = plan_mix(docs, mix_config).collect()
    assert_balanced(plan_rows, rows)

    mixed_df = mix_sources(docs.repartition(5), mix_config)
    expected = [
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    ]
    assert mixed_df.columns == docs.columns
    assert Counter(
        map(tuple, mixed_df.select("doc_id", "source").collect())
    ) == Counter(expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_balances_heavily_duplicated_rows(spark):
    rows = [(n, "w " * (n % 9 + 1), "abc"[n % 3]) for n in range(900)] + [
        (1, "x y", "c")
    ] * 701
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    assert_balanced(plan_mix(docs, queries.TRAINING_MIX).collect(), rows)


def test_handles_empty_input(spark):
    assert (
        mix_sources(spark.createDataFrame([], SCHEMA), queries.TRAINING_MIX).count()
        == 0
    )
