"""Near-duplicate document detection by Hamming distance between SimHash fingerprints.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. The top levels of
a vantage-point tree, built from a sample, partition them into shards. Each fingerprint has one home
shard and is replicated to shards whose boundary is within the search radius. Each shard searches a
local tree and emits a spanning forest of its edges, so a dense cluster costs one row per member
rather than per pair. The sample only affects partitioning: the results are exact for any sample.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import iter_utf8_bytes
from lapsewatch.llm.copies import replicate_rows
from lapsewatch.llm.frames import document_key, settle, get_shuffle_partitions
from lapsewatch.llm.vantage_tree import VantageTree
from lapsewatch.operators.components import connected_components
from lapsewatch.operators.skew import salted_join

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_LEAF_SIZE = 16
_SAMPLES_PER_SHARD = 32
_MIN_SHARD_SIZE = 64
_MAX_SHARDS = 2**18


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and blank texts
    have fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with a null
    id are grouped too, but ``component_id`` is null only if every id in the group is null.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance, shard_size)
    return grouped.selectExpr(
        "doc.doc_id", "fingerprint", "leader.doc.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 100_000,
) -> DataFrame:
    """Keep only the row with the smallest id in each of the :func:`near_duplicate_groups`."""
    grouped = _with_group_representatives(docs, shingle_words, max_distance, shard_size)
    n_copies = F.max(F.col("doc") == F.col("leader.doc")).cast("bigint")
    copy_counts = grouped.groupBy("doc").agg(
        F.count("*").alias("n_rows"), n_copies.alias("copies")
    )
    return replicate_rows(docs, copy_counts)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in over half its XXH64 shingle hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``max_distance``."""
    shard_tree = _build_shard_tree(fingerprints, shard_size)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            row_indices, shards = shard_tree.leaves_within(points, max_distance)
            home_shards = shard_tree.home_leaves(points)[row_indices]
            sharded = batch.take(row_indices).append_column("shard", pa.array(shards))
            # Two close fingerprints are each in range of the other's shard, so one direction suffices.
            yield sharded.append_column(
                "at_home", pa.array(shards == home_shards)
            ).filter(shards >= home_shards)

    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("at_home", "descending"), ("fingerprint", "ascending")])
        values = shard["fingerprint"].to_numpy()
        points = values.view(np.uint64)
        tree = VantageTree(points[shard["at_home"].to_numpy()], _LEAF_SIZE)
        roots = np.arange(len(points))
        for query_indices, neighbour_indices in tree.neighbours(points, max_distance):
            _union_sets(roots, query_indices, neighbour_indices)
        return pa.table({"a": values, "b": values[roots]}).filter(
            values != values[roots]
        )

    return (
        fingerprints.select("fingerprint")
        .mapInArrow(assign_shards, "fingerprint bigint, shard bigint, at_home boolean")
        .groupBy("shard")
        .applyInArrow(build_spanning_forest, "a bigint, b bigint")
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's key (``doc``), ``fingerprint`` and group representative (``leader``)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive, and max_distance not negative"
        )

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(fingerprint, iter_utf8_bytes(texts), repeat(shingle_words)), pa.int64()
        )

    rows = settle(
        docs.select(document_key(), compute_fingerprints("text").alias("fingerprint"))
    )
    nulls_last_key = F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc")
    fingerprints = settle(
        rows.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("leader"))
    )
    labels = connected_components(
        link_fingerprints(fingerprints, max_distance, shard_size)
    )
    labelled = settle(
        fingerprints.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )
    linked = labelled.filter("label IS NOT NULL")
    group_reps = linked.groupBy("label").agg(F.min("leader").alias("leader"))
    representatives = salted_join(
        linked.drop("leader"), group_reps, "label", spread_by="fingerprint"
    )
    representatives = representatives.unionByName(
        labelled.filter("label IS NULL")
    ).drop("label")
    rows = rows.withColumn("place", F.xxhash64("doc", F.spark_partition_id()))
    return salted_join(rows, representatives, "fingerprint", spread_by="place").drop(
        "place"
    )


def _build_shard_tree(fingerprints: DataFrame, shard_size: int) -> VantageTree:
    """Build a tree whose leaves are shards of about ``shard_size``, or smaller for parallelism."""
    count = fingerprints.count()
    min_shards = min(get_shuffle_partitions(fingerprints), count // _MIN_SHARD_SIZE)
    n_shards = min(max(math.ceil(count / shard_size), min_shards), _MAX_SHARDS)
    modulus = max(count // max(n_shards * _SAMPLES_PER_SHARD, 1), 1)
    sample = fingerprints.select("fingerprint").filter(
        F.xxhash64("fingerprint") % modulus == 0
    )
    points = sample.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    return VantageTree(points, _SAMPLES_PER_SHARD)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left`` and ``right`` pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
