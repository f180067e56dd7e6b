from collections import Counter

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.boosting import fit_forest
from lapsewatch.llm.quality import fit_quality_model, score_quality, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_rows,
    random_text,
    read_sample_table,
    with_clashing_columns,
    split_words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:line_no] for line_no, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    return fit_quality_model(docs, labels.filter("doc_id % 3 <> 0"))


def test_job_metrics_match_reference(spark, sample_dir):
    scored_rows = queries.document_quality(spark, sample_dir).collect()
    expected = {
        d["doc_id"]: reference_base_metrics(d["text"])
        for d in read_sample_table(sample_dir, "documents")
    }
    assert {
        row.doc_id: tuple(row[name] for name in BASE_METRIC_COLUMNS)
        for row in scored_rows
    } == expected
    assert not any(row.kept and row.base_failed for row in scored_rows)


def test_handles_edge_case_and_duplicate_rows(spark, model):
    phrase = random_text(1, 15)
    boundary_text = f"{phrase} {random_text(2, 70)} {phrase}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\r\na\n \n#|<",
        "a " * 9,
        boundary_text,
        random_text(3, 60_000),
    ]
    rows = [*enumerate(texts), (None, random_text(4, 20)), (3, "one")]
    scored_df = score_quality(
        with_clashing_columns(make_documents_df(spark, rows)), model
    )
    expected = [(doc_id, *reference_base_metrics(text)) for doc_id, text in rows]
    assert sorted_rows(
        scored_df.select("doc_id", *BASE_METRIC_COLUMNS).collect()
    ) == sorted_rows(expected)
    assert reference_base_metrics(boundary_text)[4:] == (30, False)


def test_predicts_held_out_labels(spark, sample_dir, model):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    scored_by_id = {row.doc_id: row for row in score_quality(docs, model).collect()}
    held_out = [
        row for row in read_sample_table(sample_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    for quality in (0, 1):
        rows = [
            scored_by_id[row["doc_id"]] for row in held_out if row["quality"] == quality
        ]
        assert (
            np.mean([row.kept == quality for row in rows if not row.base_failed])
            >= 0.99
        )


def test_applies_only_hard_rules_without_usable_labels(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, [(1, random_text(1, 40)), (2, "short"), (3, None)])
    )
    labels = spark.createDataFrame(
        [(None, 0), (1, None), (9, 0)], "doc_id bigint, quality int"
    )
    untrained_model = fit_quality_model(docs, labels)
    assert (
        filter_by_quality(docs, untrained_model).collect()
        == docs.filter("doc_id = 1").collect()
    )
    assert (
        score_quality(docs.limit(0), fit_quality_model(docs.limit(0), labels)).count()
        == 0
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = (
        np.sin(9 * features[:, 0]) + 2 * features[:, 0] + np.cos(9 * features[:, 1])
    )
    labels = (signal - 2 * features[:, 1] + np.sin(9 * features[:, 2]) > 0).astype(
        float
    )
    forest = fit_forest(features, labels, [1, -1, 0])

    def probability_deltas(column):
        sweep = np.repeat(features[:50], 40, axis=0)
        sweep[:, column] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(forest.probabilities(sweep).reshape(50, 40))

    assert probability_deltas(0).min() >= -1e-12 and probability_deltas(0).max() > 0
    assert probability_deltas(1).max() <= 1e-12 and probability_deltas(1).min() < 0
    assert probability_deltas(2).min() < 0 < probability_deltas(2).max()
