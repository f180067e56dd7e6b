"""Find repeated passages in text chunks with an Aho-Corasick automaton.

Rolling window hashes identify passages that occur in more than one document. These are compiled
into an automaton over word tokens, which then scans every chunk. Only exact word-for-word matches
are reported, so hash collisions cannot cause false positives.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.arrays import expand_ranges, find_run_bounds, rolling_hashes

_NO_OWNER = np.iinfo(np.int64).max
_PIECE_SEPARATOR = 0


def locate_repeats(
    texts: pa.Array, first_ids: np.ndarray, last_ids: np.ndarray, window_size: int
) -> dict[str, np.ndarray]:
    """Find runs of windows that occur in a document before the last one containing their chunk.

    ``texts`` are distinct chunks with single spaces between words. ``first_ids`` and ``last_ids``
    are the earliest and latest document id of each chunk. Each run has a ``piece`` (chunk index),
    ``first_window`` (offset in the chunk), ``n_windows`` and ``owner`` (the earliest document
    containing those windows).
    """
    words = pc.split_pattern(texts, b" ")
    lengths = pc.list_value_length(words).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    tokens = np.full(int((lengths + 1).sum()), _PIECE_SEPARATOR, np.uint64)
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    tokens[expand_ranges(starts, lengths)] = word_ids + 1
    chunk_at = np.repeat(np.arange(len(texts)), lengths + 1)

    positions = expand_ranges(starts, lengths - window_size + 1)
    hashes = rolling_hashes(tokens, window_size)[positions]
    passages = _find_repeated_passages(
        positions, hashes, first_ids[chunk_at], last_ids[chunk_at]
    )
    owner_at = np.full(len(tokens), _NO_OWNER)
    if len(passages):
        match_starts, passage_ids = np.array(
            list(_find_occurrences(tokens, passages, window_size))
        ).T
        owners = np.full(len(passages), _NO_OWNER)
        np.minimum.at(owners, passage_ids, first_ids[chunk_at[match_starts]])
        sizes = passages[passage_ids, 1]
        np.minimum.at(
            owner_at,
            expand_ranges(match_starts, sizes),
            np.repeat(owners[passage_ids], sizes),
        )

    run_starts, run_ends = find_run_bounds(owner_at)
    is_repeated = owner_at[run_starts] < last_ids[chunk_at[run_starts]]
    run_starts = run_starts[is_repeated]
    run_ends = run_ends[is_repeated]
    return {
        "piece": chunk_at[run_starts],
        "first_window": run_starts - starts[chunk_at[run_starts]],
        "n_windows": run_ends - run_starts,
        "owner": owner_at[run_starts],
    }


def _find_repeated_passages(
    positions: np.ndarray,
    hashes: np.ndarray,
    first_id_at: np.ndarray,
    last_id_at: np.ndarray,
) -> np.ndarray:
    """Return (start position, window count) per passage; each repeated window is in one passage.

    Every window is mapped to its leftmost (canonical) occurrence. Canonical ranges are split
    wherever any occurrence starts or stops matching them, so a passage always repeats in full.
    """
    order = np.argsort(hashes)
    positions = positions[order]
    run_starts, run_ends = find_run_bounds(hashes[order])
    min_doc_ids = np.minimum.reduceat(first_id_at[positions], run_starts)
    max_doc_ids = np.maximum.reduceat(last_id_at[positions], run_starts)
    canonical = np.where(
        min_doc_ids < max_doc_ids, np.minimum.reduceat(positions, run_starts), -1
    )
    canonical_at = np.full(len(first_id_at), -1)
    canonical_at[positions] = np.repeat(canonical, run_ends - run_starts)

    is_contiguous = (canonical_at[:-1] >= 0) & (
        canonical_at[1:] == canonical_at[:-1] + 1
    )
    span_starts = canonical_at[
        np.concatenate([[True], ~is_contiguous]) & (canonical_at >= 0)
    ]
    span_ends = (
        canonical_at[np.concatenate([~is_contiguous, [True]]) & (canonical_at >= 0)] + 1
    )
    boundaries = np.union1d(span_starts, span_ends)
    passages = np.column_stack([boundaries[:-1], np.diff(boundaries)])
    return passages[canonical_at[boundaries[:-1]] == boundaries[:-1]]


def _find_occurrences(
    tokens: np.ndarray, passages: np.ndarray, window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield (start position, passage id) for every occurrence of a passage."""
    stream = tuple(tokens.tolist())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    lengths = (passages[:, 1] + window_size - 1).tolist()
    for passage_id, (start, length) in enumerate(zip(passages[:, 0].tolist(), lengths)):
        automaton.add_word(stream[start : start + length], passage_id)
    automaton.make_automaton()
    return (
        (end + 1 - lengths[passage_id], passage_id)
        for end, passage_id in automaton.iter(stream)
    )
