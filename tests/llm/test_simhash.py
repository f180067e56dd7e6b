import re

import numpy as np
import pytest
import xxhash

from lapsewatch.llm import queries
from lapsewatch.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from lapsewatch.llm.vantage_tree import VantageTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_rows,
    random_text,
    read_sample_table,
    with_clashing_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def pairs_within_hamming_distance(points, max_distance):
    return np.argwhere(
        np.bitwise_count(points[:, None] ^ points) <= max_distance
    ).tolist()


def reference_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def clustered_points():
    """Generate random fingerprints with near neighbours, a dense cluster and a chain of bit flips."""
    rng = np.random.default_rng(1)
    random_points = rng.integers(0, 2**64, 700, np.uint64)
    masks = np.uint64(1) << rng.integers(0, 64, (3, 700), np.uint64)
    chain = np.bitwise_xor.accumulate(masks[0, :200])
    neighbours = random_points ^ masks[0] ^ masks[1]
    return np.unique(
        [
            *random_points,
            *neighbours,
            *chain,
            *(random_points[0] ^ masks[0] ^ masks[1] ^ masks[2]),
        ]
    )


def test_job_matches_brute_force(spark, sample_dir):
    docs = sorted(
        read_sample_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    fingerprints = np.array(
        [reference_fingerprint(doc["text"]) for doc in docs], np.uint64
    )
    components = reference_connected_components(
        range(len(docs)), pairs_within_hamming_distance(fingerprints, 2)
    )
    expected = [
        (doc["doc_id"], f"{fingerprints[i]:016x}", docs[components[i]]["doc_id"])
        for i, doc in enumerate(docs)
    ]
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_vantage_tree_finds_each_pair_within_radius_once(reach):
    points = clustered_points()
    blocks = VantageTree(points, 8).neighbours(points, reach)
    actual = [list(pair) for block in blocks for pair in zip(*block)]
    assert sorted(actual) == pairs_within_hamming_distance(points, reach)


def test_preserves_connected_components_across_shard_boundaries(spark):
    points = clustered_points()
    values = points.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, 2, shard_size=60).collect()
    all_pairs = [
        (values[a], values[b]) for a, b in pairs_within_hamming_distance(points, 2)
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, all_pairs)


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_edge_case_rows_and_large_duplicate_group(spark):
    long_text = random_text(1, 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ONE"),
        (20, "ONE"),
        (None, "one"),
        (None, "alone"),
    ]
    rows += [
        (21, long_text),
        *((doc_id, random_text(2, 5)) for doc_id in range(100, 2100)),
    ]
    groups = {0: 0, 1: 0, 2: 0, 20: 3, **dict.fromkeys(range(100, 2100), 100)}
    expected = [
        (
            doc_id,
            reference_fingerprint(text),
            3 if text == "one" else groups.get(doc_id, doc_id),
        )
        for doc_id, text in rows
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    actual = [
        (doc_id, bits % 2**64, group_id)
        for doc_id, bits, group_id in near_duplicate_groups(docs).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)

    deduplicated_df = drop_near_duplicates(docs.union(docs))
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        zip([0, 3, 4, 5, 6, 7, 21, 100, None])
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
