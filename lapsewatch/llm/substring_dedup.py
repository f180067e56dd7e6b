"""Substring deduplication: remove long passages that already appear in an earlier document.

The repeated passages of a large corpus do not fit in a single automaton, and streaming each
document through every shard would take quadratic time. Instead, each window of words has an anchor
(its minimizer, the smallest hash of its n-grams), which determines the only shard where the window
can match. Consecutive windows usually share an anchor and are shuffled together as one piece.

1. Split all documents into pieces, and use hashes alone to find anchors shared between documents.
2. Deduplicate the pieces with a shared anchor and route them to its shard. A skewed anchor with
   many distinct pieces, as in boilerplate, is split by partitioning its windows on their own hash.
3. In each shard, verify the repeated passages, compile an automaton and locate every occurrence.
4. Join the occurrences back to their documents and remove the covered words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    bounded_ranges,
    find_run_bounds,
    iter_utf8_bytes,
    rolling_hashes,
    rolling_min,
)
from lapsewatch.llm.frames import DOCUMENT_KEY_SCHEMA, document_key, settle
from lapsewatch.llm.passage_automata import locate_repeats
from lapsewatch.operators.skew import salted_join

_PIECES_PER_BATCH = 2**14
_MAX_CACHED_PIECES = 2**18


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    max_variants: int = 1000,
    automaton_bytes: int = 2**21,
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``text`` for each input row.
    Words are split on ASCII whitespace. A word is removed if it falls within ``window`` consecutive
    words that also appear in the original text of a document with a smaller id. ``removed`` lists
    the removed word ranges, zero-based with ``stop`` exclusive. ``text`` is the remaining words,
    joined by spaces.

    Null text is treated as empty. Texts shorter than a window are preserved, as are repeats within
    one document or between rows with the same id. Rows with a null id are excluded from matching.
    An anchor is split at about ``max_variants`` distinct pieces, and each automaton handles about
    ``automaton_bytes`` of pieces; neither setting affects the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    docs = docs.select(document_key(), "text")
    docs_with_id = docs.filter("doc.doc_id IS NOT NULL")
    shared = settle(
        _filter_shared_spans(
            settle(_find_anchor_spans(docs_with_id, window)), max_variants
        )
    )
    pieces = settle(
        _extract_pieces(docs_with_id.join(shared.hint("shuffle_hash"), "doc"), window)
    )
    repeats = settle(_find_repeated_spans(pieces, window, automaton_bytes))

    positions = pieces.select("doc", "start", "digest")
    matches = salted_join(positions, repeats, "digest", spread_by="doc").filter(
        "doc.doc_id > owner"
    )
    start = F.col("start") + F.col("first_window")
    span = F.array(start, start + F.col("n_windows") + (window - 1))
    duplicate_spans = matches.groupBy("doc").agg(F.collect_set(span).alias("spans"))
    return _remove_spans(
        docs.join(settle(duplicate_spans).hint("shuffle_hash"), "doc", "left")
    )


def _find_anchor_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return ``start``, ``n_windows`` and a ``variant`` hash per run of same-``anchor`` windows."""
    ngram_size = max(window // 3, 1)

    def find_spans(text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.split()), np.uint64
        )
        ngram_hashes = rolling_hashes(word_hashes, ngram_size).view(np.int64)
        anchors = rolling_min(ngram_hashes, window - ngram_size + 1)
        starts, stops = find_run_bounds(anchors)
        prefix_sums = np.concatenate([[0], np.cumsum(ngram_hashes)])
        variants = (
            prefix_sums[stops + window - ngram_size] - prefix_sums[starts]
        ) >> 40
        return np.stack([anchors[starts], starts, stops - starts, variants])

    def find_spans_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_spans = [find_spans(text) for text in iter_utf8_bytes(batch["text"])]
            rows = np.repeat(
                np.arange(len(doc_spans)), [spans.shape[1] for spans in doc_spans]
            )
            columns = [batch["doc"].take(rows), *np.concatenate(doc_spans, axis=1)]
            yield pa.record_batch(
                columns, ["doc", "anchor", "start", "n_windows", "variant"]
            )

    schema = f"{DOCUMENT_KEY_SCHEMA}, anchor bigint, start bigint, n_windows bigint, variant bigint"
    return docs.mapInArrow(find_spans_in_batches, schema)


def _filter_shared_spans(spans: DataFrame, max_variants: int) -> DataFrame:
    """Collect, per document, the ``spans`` whose anchor also appears in another document."""
    anchors = spans.groupBy("anchor").agg(
        (F.min("doc.doc_id") < F.max("doc.doc_id")).alias("recurs"),
        (F.approx_count_distinct("variant", rsd=0.3) > max_variants).alias("crowded"),
    )
    shared_anchors = settle(anchors.filter("recurs")).hint("shuffle_hash")
    shared_spans = salted_join(
        spans.drop("variant"), shared_anchors, "anchor", spread_by="doc"
    )
    span = F.array("anchor", "start", "n_windows", F.col("crowded").cast("bigint"))
    return shared_spans.groupBy("doc").agg(F.collect_set(span).alias("stretches"))


def _extract_pieces(docs: DataFrame, window: int) -> DataFrame:
    """Emit each piece's ``doc``, ``start``, ``digest``, ``route`` and, once per task, ``text``."""
    piece_type = pa.struct(
        {
            "start": pa.int64(),
            "digest": pa.binary(),
            "route": pa.int64(),
            "text": pa.binary(),
        }
    )

    def split_text(text: bytes, spans: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        words = text.split()
        for anchor, start, n_windows, is_skewed in spans.tolist():
            if not is_skewed:
                yield start, anchor, b" ".join(
                    words[start : start + n_windows + window - 1]
                )
                continue
            for window_start in range(start, start + n_windows):
                piece = b" ".join(words[window_start : window_start + window])
                yield window_start, xxhash.xxh3_64_intdigest(piece) >> 1, piece

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_digests = set()
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(iter_utf8_bytes(batch["text"])):
                for start, route, piece in split_text(
                    text, _to_matrix(batch["stretches"][row], 4)
                ):
                    digest = xxhash.xxh3_128_digest(piece)
                    rows.append(row)
                    pieces.append(
                        (
                            start,
                            digest,
                            route,
                            None if digest in seen_digests else piece,
                        )
                    )
                    seen_digests.add(digest)
                if len(rows) >= _PIECES_PER_BATCH or rows and row == len(batch) - 1:
                    piece_batch = pa.RecordBatch.from_struct_array(
                        pa.array(pieces, piece_type)
                    )
                    yield piece_batch.append_column("doc", batch["doc"].take(rows))
                    rows, pieces = [], []
                if len(seen_digests) > _MAX_CACHED_PIECES:
                    seen_digests.clear()

    schema = (
        f"start bigint, digest binary, route bigint, text binary, {DOCUMENT_KEY_SCHEMA}"
    )
    return docs.mapInArrow(split_batches, schema)


def _find_repeated_spans(
    pieces: DataFrame, window: int, automaton_bytes: int
) -> DataFrame:
    """Find the runs of repeated windows in each distinct piece, keyed by ``digest``."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rebatch_by_route(batches, automaton_bytes):
            id_bounds = shard["first_id"].to_numpy(), shard["last_id"].to_numpy()
            repeats = locate_repeats(shard["text"], *id_bounds, window)
            yield pa.record_batch(
                {"digest": shard["digest"].take(repeats.pop("piece")), **repeats}
            )

    distinct_pieces = pieces.groupBy("route", "digest").agg(
        F.min("doc.doc_id").alias("first_id"),
        F.max("doc.doc_id").alias("last_id"),
        F.first("text", ignorenulls=True).alias("text"),
    )
    schema = "digest binary, first_window bigint, n_windows bigint, owner bigint"
    return (
        distinct_pieces.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(search_shards, schema)
    )


def _rebatch_by_route(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``route`` into shards of about ``max_bytes``, keeping routes whole."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts, stops = find_run_bounds(rows["route"].to_numpy())
        sizes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), starts)
        shards = [
            rows[starts[a] : stops[b - 1]] for a, b in bounded_ranges(sizes, max_bytes)
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _remove_spans(docs: DataFrame) -> DataFrame:
    int64 = pa.int64()
    spans_type = pa.list_(pa.struct({"start": int64, "stop": int64}))
    row_type = pa.struct(
        dict(n_words=int64, n_removed=int64, removed=spans_type, text=pa.binary())
    )

    def trim_text(text: bytes, spans: pa.ListScalar) -> tuple:
        words = text.split()
        removed = []
        for start, stop in (
            sorted(_to_matrix(spans, 2).tolist()) if spans.is_valid else ()
        ):
            if removed and start <= removed[-1][1]:
                removed[-1] = (removed[-1][0], max(stop, removed[-1][1]))
            else:
                removed.append((start, stop))
        bounds = [0, *(bound for span in removed for bound in span), len(words)]
        remaining = [
            b" ".join(words[a:b]) for a, b in zip(bounds[::2], bounds[1::2]) if a < b
        ]
        return (
            len(words),
            sum(stop - start for start, stop in removed),
            removed,
            b" ".join(remaining),
        )

    def trim_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                chunk = batch[start : start + 1024]
                trimmed = pa.array(
                    map(trim_text, iter_utf8_bytes(chunk["text"]), chunk["spans"]),
                    row_type,
                )
                result_batch = pa.RecordBatch.from_struct_array(trimmed)
                yield result_batch.add_column(0, "doc_id", chunk["doc_id"])

    trimmed = docs.select("doc.doc_id", "text", "spans").mapInArrow(
        trim_batches,
        "doc_id bigint, n_words bigint, n_removed bigint,"
        " removed array<struct<start: bigint, stop: bigint>>, text binary",
    )
    return trimmed.withColumn("text", F.col("text").cast("string"))


def _to_matrix(rows: pa.ListScalar, width: int) -> np.ndarray:
    return rows.values.flatten().to_numpy().reshape(-1, width)
