import random

import pytest

from lapsewatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_rows,
    random_text,
    with_clashing_columns,
    split_words,
)


def reference_substring_dedup(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), sorted(
            removed_positions
        ), deduplicated_text


def assert_matches_reference(spark, rows, window, **kwargs):
    docs = with_clashing_columns(make_documents_df(spark, rows))
    actual = [
        (*row[:3], [pos for span in row.removed for pos in range(*span)], row.text)
        for row in remove_repeated_passages(docs, window, **kwargs).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(reference_substring_dedup(rows, window))


def test_handles_edge_case_rows_and_passages_near_window_size(spark):
    source = random_text(1, 300).split()
    long_text = random_text(2, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), " ".join(source)),
        (None, " ".join(source)),
    ]
    rows += [
        (10 + n, "a " + "\n ".join(source[n : 2 * n]) + " b") for n in (49, 50, 51, 120)
    ]
    rows += [
        (20, f"{random_text(3, 60)} {random_text(3, 60)}"),
        (21, random_text(4, 70)),
        (21, random_text(4, 70)),
    ]
    rows += [
        (21, random_text(3, 55)),
        (None, random_text(5, 60)),
        (22, random_text(5, 60)),
        (23, "la " * 900),
    ]
    rows += [(24, "la " * 50), (25, long_text), (2**63 - 1, f"new {long_text}")]
    assert_matches_reference(spark, rows, 50)


@pytest.mark.parametrize(("window", "max_variants"), [(1, 1000), (7, 1000), (7, 3)])
@pytest.mark.usefixtures("no_broadcasts")
def test_removes_overlapping_duplicates_with_small_shards(spark, window, max_variants):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(120)]
    rows += [
        (n, f"{random_text(n, 4)} {random_text(0, 12)} {random_text(-n, 4)}")
        for n in range(200, 900)
    ]
    assert_matches_reference(
        spark, rows, window, max_variants=max_variants, automaton_bytes=500
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
