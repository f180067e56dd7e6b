import zlib

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.gru import PAD, ByteGRU, TrainingConfig, split_into_windows
from lapsewatch.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_table,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"

# Two synthetic languages that share an alphabet and differ only in letter order.
FORWARD, BACKWARD = ["abc", "def"], ["cba", "fed"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(3, 4, rng)
    for name in ("inputs", "recurrent", "outputs", "bias"):
        setattr(network, name, getattr(network, name).astype(float))
    windows, classes = split_into_windows([b"abcab", b"ca", b"bbcaa"], 5)

    def compute_loss():
        true_class_probs = network.label_positions(windows)[classes, :, np.arange(3)]
        return -np.log(true_class_probs[windows != PAD]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, classes)):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_padding_does_not_affect_predictions():
    network = ByteGRU(3, 4, np.random.default_rng(0))
    assert network.pool([b"abcde"], 5) == pytest.approx(
        network.pool([b"abcde"], 40), abs=1e-5
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_table(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_handles_edge_cases_and_scores_full_text(spark):
    training_data = [(n, random_text(n, 30, FORWARD), "fw") for n in range(30)] * 2
    training_data += [(None, random_text(n, 30, BACKWARD), "bw") for n in range(3)]
    training_data += [(1, None, "xx"), (2, "12 34", "yy"), (3, "abc", None)]
    training_data = with_clashing_columns(spark.createDataFrame(training_data, SCHEMA))
    model = fit_language_model(training_data, settings=TrainingConfig(steps=60))
    assert model.languages == ("bw", "fw")

    mixed_text = f"{random_text(1, 5000, FORWARD)} {random_text(2, 15_000, BACKWARD)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "12 ?! 😀"),
        (11, mixed_text),
        (None, random_text(99, 9, FORWARD)),
    ]
    predictions = identify_languages(
        with_clashing_columns(make_documents_df(spark, rows * 2)), model
    ).collect()
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert len(predictions) == 2 * len(rows)
    assert {doc_id for doc_id in by_id if by_id[doc_id] == ("und", 0)} == {0, 1, 2, 10}
    assert by_id[11] == ("bw", pytest.approx(0.75, abs=0.05)) and by_id[None][0] == "fw"


def test_empty_training_set(spark):
    model = fit_language_model(spark.createDataFrame([], SCHEMA))
    assert identify_languages(
        make_documents_df(spark, [(1, "abc")]), model
    ).collect() == [(1, "und", 0)]
    assert identify_languages(make_documents_df(spark, []), model).count() == 0
