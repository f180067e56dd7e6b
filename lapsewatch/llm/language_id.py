"""Document language identification with a small byte-level recurrent network.

The network is trained on a bounded sample and serialized with each task. Inference averages the
per-byte class probabilities of each text in a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import iter_text_slices, iter_utf8_bytes
from lapsewatch.llm.gru import ByteGRU, TrainingConfig, split_into_windows, train

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER_PATTERN = r"\p{L}"
_EXCERPT_CHARS = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteGRU | None
    window_bytes: int

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return the most likely language and its probability for each UTF-8 text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        has_letter = regex.compile(_LETTER_PATTERN).search
        return [
            (
                (self.languages[probabilities.argmax()], float(probabilities.max()))
                if has_letter(text.decode(errors="replace"))
                else (UNDETERMINED, 0.0)
            )
            for text, probabilities in zip(
                texts, self.network.pool(texts, self.window_bytes)
            )
        ]


def fit_language_model(
    docs_df: DataFrame,
    max_rows: int = 20_000,
    settings: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``max_rows`` documents.

    Sampling and training are balanced across languages. Each sampled document contributes one
    excerpt at a hash-based offset. Rows with a null ``lang`` or no letters are ignored.
    """
    excerpts_by_language = _sample_excerpts(
        docs_df.filter("lang IS NOT NULL"), max_rows
    )
    class_excerpts = list(excerpts_by_language.values())
    width = settings.window_bytes

    def sample_batch(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(class_excerpts), size=settings.batch_windows)
        windows = []
        for label, (excerpt_fraction, offset_fraction) in zip(
            labels, rng.random((len(labels), 2))
        ):
            excerpt = class_excerpts[label][
                int(excerpt_fraction * len(class_excerpts[label]))
            ]
            start = int(offset_fraction * max(len(excerpt) - width // 4, 0))
            windows.append(excerpt[start : start + width])
        return split_into_windows(windows, width)[0], labels

    network = (
        train(len(class_excerpts), sample_batch, settings) if class_excerpts else None
    )
    return LanguageModel(tuple(excerpts_by_language), network, width)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each input row.

    Predictions use the full text and no other column. Null texts and texts with no letters get
    ``und`` with score 0, as does every text if the model had no training data. Ties resolve to the
    language that sorts first. Rows are scored independently, so duplicates and null ids need no
    special handling.
    """
    prediction_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batch_predictions = (
            model.predict(list(iter_utf8_bytes(batch)))
            for batch in iter_text_slices(texts, 2**20)
        )
        return pa.array(
            [row for batch in batch_predictions for row in batch], prediction_type
        )

    return docs_df.select("doc_id", predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _sample_excerpts(labelled_df: DataFrame, max_rows: int) -> dict[str, list[bytes]]:
    language_counts = labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not language_counts:
        return {}
    rows_per_language = max(max_rows // len(language_counts), 1)
    languages, row_counts = map(list, zip(*language_counts))
    sample_modulus = F.ceil(
        F.map_from_arrays(F.lit(languages), F.lit(row_counts))[F.col("lang")]
        / rows_per_language
    )
    text_hash = F.xxhash64("text")
    num_offsets = F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0)) + 1
    excerpt = F.substring(
        "text",
        (F.pmod(F.xxhash64(text_hash), num_offsets) + 1).cast("int"),
        _EXCERPT_CHARS,
    )
    sampled_rows = (
        labelled_df.filter(text_hash % sample_modulus == 0)
        .select("lang", excerpt.alias("text"))
        .filter(F.col("text").rlike(_LETTER_PATTERN))
        .distinct()
        .orderBy(text_hash, "lang")
        .take(max_rows)
    )
    excerpts_by_language = {}
    for language, text in sorted(sampled_rows):
        excerpts_by_language.setdefault(language, []).append(text.encode())
    return excerpts_by_language
