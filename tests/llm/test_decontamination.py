import random

import pytest

from lapsewatch.llm import qgram_filter, queries
from lapsewatch.llm.decontamination import drop_contaminated, find_contamination
from lapsewatch.llm.qgram_filter import MatchRule, PassageIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edit_distances,
    apply_random_edits,
    sorted_rows,
    random_text,
    read_sample_table,
    with_clashing_columns,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def min_edit_distance(item, text, rule):
    starts = range(max(len(item) - rule.passage_chars, 0) + 1)
    passages = [
        item[start : start + rule.passage_chars]
        for start in starts
        if len(item) >= rule.min_chars
    ]
    costs = [
        (min(edit_distances(passage, text, anywhere=True)), len(passage))
        for passage in passages
    ]
    return min(
        (cost for cost, length in costs if cost <= rule.budget(length)), default=None
    )


@pytest.mark.parametrize("hits_at_once", [50, 2**20])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(30, 0.15, 4, 8), MatchRule(24, 0, 5, 5)]
)
def test_qgram_filter_matches_brute_force_alignment(rule, hits_at_once, monkeypatch):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)

    def random_letters(length):
        return "".join(rng.choices("abcé", k=length))

    items = [random_letters(length) for length in (4, 9, 25, 60, 110)] + ["ab" * 20]
    texts = [
        random_letters(rng.choice([0, 30]))
        + apply_random_edits(item, edits, rng)
        + random_letters(rng.choice([0, 30]))
        for item in items
        for edits in (0, 1, 3, 5, 8, 11, 14, 18)
    ]
    actual = {}
    for text_idx, item_idx, edits, _ in PassageIndex(items, rule).search(texts):
        actual[text_idx, item_idx] = min(edits, actual.get((text_idx, item_idx), edits))
    expected = {
        (text_idx, item_idx): edits
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (edits := min_edit_distance(item, text, rule)) is not None
    }
    assert actual == expected and expected


@pytest.mark.parametrize("edits", [0, 8, 9])
def test_matches_excerpt_at_any_item_offset(edits):
    item = "".join(random.Random(1).choices("abcdefghij", k=250))
    texts = []
    for start in range(len(item) - 79):
        excerpt = list(item[start : start + 80])
        excerpt[7 : 8 * edits : 8] = "x" * edits
        texts.append(f"zzz{''.join(excerpt)}zzz")
    matches = sorted(
        PassageIndex(["", item, item[::-1]], MatchRule()).search(texts), reverse=True
    )
    best_matches = {
        (text_idx, item_idx): (cost, end) for text_idx, item_idx, cost, end in matches
    }
    assert best_matches == {
        (text_idx, 1): (edits, 83) for text_idx in range(len(texts)) if edits <= 8
    }


def test_job_finds_all_verbatim_items_without_false_positives(spark, sample_dir):
    items = [
        (row["item_id"], row["text"].lower())
        for row in read_sample_table(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: row["text"].lower()
        for row in read_sample_table(sample_dir, "documents")
    }
    rows = queries.benchmark_leaks(spark, sample_dir).collect()
    matches = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    verbatim = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id, text in items
        if text in texts[doc_id]
    }
    assert len(rows) == len(texts) and verbatim and verbatim <= matches
    for doc_id, item_id in matches - verbatim:
        text = dict(items)[item_id]
        assert any(
            text[start : start + 30] in texts[doc_id] for start in range(len(text) - 29)
        )


def test_handles_edge_case_documents_and_items_across_blocks(spark):
    item = random_text(1, 40)[:80]
    other_item = random_text(2, 60)
    reformatted_item = f"İ😀 -- {item.upper().replace(' ', ',  ')}"
    items = [
        (7, item),
        (7, item),
        (None, other_item),
        (8, None),
        (9, ""),
        (10, "one"),
        (11, "?! " * 30),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, item[:40]),
        (21, item[40:]),
        (22, reformatted_item + " and more"),
    ]
    rows += [(23, f"{random_text(3, 80_000)} {item} {item}")] + [
        (None, other_item[50:220])
    ] * 2
    docs = with_clashing_columns(make_documents_df(spark, rows)).coalesce(1)
    results = find_contamination(
        docs, make_benchmark_df(spark, items), block_chars=200
    ).collect()
    leaks = [(row.doc_id, *leak) for row in results for leak in row.leaks]
    assert len(results) == len(rows) and sum(row.contaminated for row in results) == 4
    assert leaks[:2] == [
        (22, 7, 0, len(reformatted_item)),
        (23, 7, 0, len(rows[-3][1]) - 81),
    ]
    assert [leak[:3] for leak in leaks[2:]] == [(None, None, 0)] * 2

    clean_df = drop_contaminated(
        docs, with_clashing_columns(make_benchmark_df(spark, items))
    )
    assert clean_df.collect() == docs.filter("doc_id < 22").collect()


@pytest.mark.usefixtures("no_broadcasts")
def test_results_are_independent_of_block_size(spark):
    items = [(item_id, random_text(item_id, 20)) for item_id in range(6)]
    rows = [
        *items,
        (6, " ".join(text for _, text in items)),
        (7, random_text(7, 50)),
        (None, None),
    ]
    docs, items = with_clashing_columns(
        make_documents_df(spark, rows * 2)
    ), make_benchmark_df(spark, items)
    single_block, multi_block = (
        find_contamination(docs, items, block_chars=n).collect() for n in (10**6, 250)
    )
    assert sorted_rows(multi_block) == sorted_rows(single_block)
    assert [len(row.leaks) for row in multi_block if row.doc_id == 6] == [6, 6]

    clean_rows = drop_contaminated(docs, items, block_chars=250).collect()
    assert sorted_rows(clean_rows) == sorted_rows(
        docs.filter("doc_id = 7 OR text IS NULL").collect()
    )


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, random_text(1, 30))])
    items = make_benchmark_df(spark, [(1, random_text(1, 30))])
    assert find_contamination(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 1
    assert drop_contaminated(docs, make_benchmark_df(spark, [(1, "tiny")])).count() == 1
