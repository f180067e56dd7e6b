"""Document quality scoring with two hard rules and boosted trees over text statistics.

Words are delimited by ASCII whitespace. Scoring is a single pass over the texts with no shuffle.
Only training collects data to the driver: the statistics of a bounded sample of labelled rows.
"""

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import iter_utf8_bytes
from lapsewatch.llm.boosting import BoostingConfig, Forest, fit_forest

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

# The ASCII characters counted by each character-level statistic.
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
}
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_NON_WORD_CHAR_BYTES = string.whitespace.encode() + _UTF8_CONTINUATIONS

STATISTICS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_echoed_words",
    *_COUNTED_CHARACTERS,
)

# Each feature is a ratio of two statistics: (numerator, denominator, monotonic constraint).
# The score is non-increasing in the feature for -1, non-decreasing for 1 and unconstrained for 0.
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_digits", "word_chars", 0),
    ("n_distinct_words", "n_words", 1),
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echoed_words", "n_words", -1),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a quality classifier on ``docs`` and ``labels`` (``doc_id``, ``quality`` as 0 or 1).

    At most ``max_rows`` labelled documents are sampled by a hash of their id. Label rows containing
    nulls are dropped, and conflicting labels resolve to the minimum. With no labels, the model
    keeps every document that passes the hard rules.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )

    @F.arrow_udf("array<bigint>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(text_statistics, iter_utf8_bytes(texts)), pa.list_(pa.int64())
        )

    training_rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", compute_statistics("text").alias("statistics"))
        .orderBy("doc_id", "statistics")
        .take(max_rows)
    )
    features = _build_features(
        _statistics_by_name([row.statistics for row in training_rows])
    )
    targets = np.array([row.quality > 0 for row in training_rows], float)
    return fit_forest(
        features, targets, [constraint for *_, constraint in FEATURES], config
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id``, the :data:`STATISTICS` and the quality result for each row of ``docs``.

    ``base_failed`` flags texts with fewer than 20 words or over 30% of their words in repeated
    8-word windows; null and empty texts have no words and so fail. ``score`` is the predicted
    probability that the text is high quality. ``kept`` requires passing both rules and scoring at
    least ``min_score``. Each row is scored independently on its full text, so duplicate rows and
    null ids need no special handling.
    """
    result_col = _quality_verdict(model, min_score).alias("verdict")
    return docs.select("doc_id", result_col).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with columns unchanged."""
    return docs.filter(_quality_verdict(model, min_score)["kept"])


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the :data:`STATISTICS` of one UTF-8 text. Blank lines are not counted."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NON_WORD_CHAR_BYTES)),
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
        len(lines),
        len(set(words)),
        sum(map(operator.eq, words, words[1:])),
        *(
            len(text) - len(text.translate(None, chars))
            for chars in _COUNTED_CHARACTERS.values()
        ),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW_WORDS))))
    if len(set(windows)) == len(windows):
        return 0
    is_repeated = np.fromiter(map(Counter(windows).get, windows), int, len(windows)) > 1
    gaps = np.diff(np.flatnonzero(is_repeated))
    return int(np.minimum(gaps, REPEAT_WINDOW_WORDS).sum()) + REPEAT_WINDOW_WORDS


def _statistics_by_name(statistics: list) -> dict[str, np.ndarray]:
    return dict(
        zip(STATISTICS, np.array(statistics, np.int64).reshape(-1, len(STATISTICS)).T)
    )


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[numer] / np.maximum(counts[denom], 1) for numer, denom, _ in FEATURES
    ]
    return np.column_stack(ratios)


def _quality_verdict(model: Forest, min_score: float) -> Column:
    statistics_schema = ", ".join(f"{name} bigint" for name in STATISTICS)

    @F.arrow_udf(
        f"{statistics_schema}, base_failed boolean, kept boolean, score double"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        counts = _statistics_by_name(
            [text_statistics(text) for text in iter_utf8_bytes(texts)]
        )
        base_failed = counts["n_words"] < MIN_WORDS
        base_failed |= (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        scores = model.probabilities(_build_features(counts))
        keep_mask = ~base_failed & (scores >= min_score)
        columns = {
            **counts,
            "base_failed": base_failed,
            "kept": keep_mask,
            "score": scores,
        }
        return pa.record_batch(columns).to_struct_array()

    return score_texts("text")
