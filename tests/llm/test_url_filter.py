from collections import Counter, defaultdict
from math import log

import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tests.llm.corpus import (
    sorted_rows,
    random_text,
    read_sample_table,
    with_clashing_columns,
)

# Synthetic URLs with their expected host, path and matching rule.
URL_CASES = [
    (None, "", "", None),
    ("", "", "", None),
    ("example.org/es/", "", "", None),
    ("http://org/", "org", "/", "org/"),
    ("http://example.org", "example.org", "", None),
    ("http://example.org?to=/es/", "example.org", "", None),
    (
        "HTTP://WWW.Example.ORG/es/1?a=/b#c",
        "www.example.org",
        "/es/1",
        "example.org/es/",
    ),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://example.org/en/19#x?y", "example.org", "/en/19", "example.org/en/1"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("http://ÄB.com/fr/😀\nx", "Äb.com", "/fr/😀\nx", "com/fr/"),
    ("a?b://x.com/de/http://y.org/", "x.com", "/de/http://y.org/", "com/de/"),
    ("http://x.net/" + "ab" * 30_000, "x.net", "/" + "ab" * 30_000, None),
]


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def reference_log_likelihood(training_urls, url, order):
    counts_by_context = defaultdict(Counter)

    def iter_transitions(text):
        text = "\x02" * order + text + "\x03"
        for pos in range(order, len(text)):
            yield [text[pos - depth : pos] for depth in range(order + 1)], text[pos]

    for contexts, char in (
        transition for text in training_urls for transition in iter_transitions(text)
    ):
        for context in contexts:
            counts_by_context[context][char] += 1
    total = 0
    for contexts, char in iter_transitions(url):
        probability = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[char] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += log(probability)
    return total / (len(url) + 1)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = with_clashing_columns(
        make_pages_df(spark, [case[0] for case in URL_CASES])
    )
    scored_rows = filter_urls(pages_df.union(pages_df), queries.URL_RULES).collect()
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(URL_CASES)]
    assert sorted_rows(row[:4] for row in scored_rows) == sorted_rows(expected * 2)
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert all(row.verdict == verdicts[row.rule] for row in scored_rows if row.rule)
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.allow_chance <= 1
        for row in scored_rows
    )


@pytest.mark.parametrize("max_broadcast_grams", [0, 1_000_000])
@pytest.mark.usefixtures("no_broadcasts")
def test_classifies_unmatched_urls_by_similarity_to_rule_matched_urls(
    spark, max_broadcast_grams
):
    def make_urls(host, words, seeds):
        return [
            f"http://{host}/{random_text(seed, 3, words).replace(' ', '-')}"
            for seed in seeds
        ]

    allow_words = ["wiki", "docs", "paper"]
    block_words = ["casino", "xxx", "bet77"]
    allowed = make_urls("a.org", allow_words, range(60))
    blocked = make_urls("b.com", block_words, range(60))
    unmatched = make_urls("c.net", allow_words, range(60, 70)) + make_urls(
        "c.net", block_words, range(60, 70)
    )
    pages_df = make_pages_df(spark, unmatched + allowed + blocked + blocked[:1] * 1500)
    rules = [UrlRule(ALLOW, "org"), UrlRule(ALLOW, "com"), UrlRule(BLOCK, "com")]
    scored_df = filter_urls(
        pages_df, rules, order=3, max_broadcast_grams=max_broadcast_grams
    )
    rows = scored_df.orderBy("page_id").take(20)
    assert [row.verdict for row in rows] == [ALLOW] * 10 + [BLOCK] * 10

    training_urls = {
        row.url for row in pages_df.filter("xxhash64(url) % 5 <> 0").collect()
    }
    for row, url in zip(rows, unmatched):
        allow_ll, block_ll = (
            reference_log_likelihood(training_urls & {*urls}, url, 3)
            for urls in (allowed, blocked)
        )
        assert row.log_ratio == pytest.approx(allow_ll - block_ll)


def test_handles_empty_training_data(spark):
    scored_rows = filter_urls(make_pages_df(spark, ["http://a.net/"]), []).collect()
    assert scored_rows == [(0, "a.net", "/", None, ALLOW, 0, 0.5)]
    assert filter_urls(make_pages_df(spark, []), queries.URL_RULES).count() == 0


def test_job_classifies_all_pages_and_predictions_agree_with_rules(spark, sample_dir):
    scored_rows = queries.url_verdicts(spark, sample_dir).collect()
    agreements = [
        (row.allow_chance >= 0.5) == (row.verdict == ALLOW)
        for row in scored_rows
        if row.rule
    ]
    assert len(scored_rows) == len(read_sample_table(sample_dir, "pages"))
    assert sum(agreements) >= 0.85 * len(agreements)
