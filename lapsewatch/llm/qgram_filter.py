"""Approximate passage matching within an edit budget, using a q-gram filter and banded alignment.

A passage of ``m`` characters that occurs with ``k`` edits still shares ``m + 1 - q * (k + 1)`` of
its q-grams with the text, all on ``k + 1`` adjacent diagonals. Hits are counted in diagonal bands
that overlap by half and are wide enough for one band to contain them all. Within a band, they are
counted in a sliding window over the item, so the filter has no false negatives at any offset. Only
windows that reach the threshold are aligned (Rasmussen, Stoye and Myers, "Efficient q-gram filters
for finding all epsilon-matches over a given length", 2006).
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from lapsewatch.llm.arrays import (
    bounded_ranges,
    expand_ranges,
    find_run_bounds,
    rolling_hashes,
)

_SPACE = ord(" ")
_TEXT_END = 0
_BASIC_PLANE = 0x10000
_HITS_AT_ONCE = 2**20
_BANDS_AT_ONCE = 2**12
_OFFSET_BITS = 32
_OFFSET_MASK = 2**_OFFSET_BITS - 1


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria for detecting a leaked benchmark item.

    Matching is case-insensitive, and runs of whitespace and punctuation collapse to one space. A
    passage is any ``passage_chars`` consecutive characters of an item. A shorter item is a single
    passage, and items under ``min_chars`` are skipped as too short to indicate contamination. The
    maximum edit distance is ``error_rate`` times the passage length, capped so that at least one
    q-gram stays intact.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 20

    def __post_init__(self):
        if not 2 <= self.q <= self.min_chars <= self.passage_chars <= 10_000:
            raise ValueError("expected 2 <= q <= min_chars <= passage_chars <= 10000")
        if not 0 <= self.error_rate < 1:
            raise ValueError("expected 0 <= error_rate < 1")

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of this length."""
        return min(int(length * self.error_rate + 1e-9), length // self.q - 1)


class PassageIndex:
    """Hash index from item q-grams to their offsets. Collisions can add hits but never drop any."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        self.rule = rule
        self.folding = _build_normalization_table()
        self.slack = rule.budget(rule.passage_chars)
        self.band_bits = self.slack.bit_length()
        normalized = (self._fold([item])[0][:-1] for item in items)
        normalized = [
            codes[:-1] if len(codes) and codes[-1] == _SPACE else codes
            for codes in normalized
        ]
        sizes = np.array([len(codes) for codes in normalized], int)
        # Items are concatenated, and each passage is identified by its start offset.
        self.codes = np.concatenate(
            [*normalized, np.zeros(rule.passage_chars, np.uint32)]
        )
        self.length = np.minimum(sizes, rule.passage_chars)
        self.first_passage = np.cumsum(sizes) - sizes
        self.last_passage = self.first_passage + sizes - self.length
        self.budget = np.array([rule.budget(length) for length in self.length], int)
        self.min_hits = self.length + 1 - rule.q * (self.budget + 1)
        eligible = sizes >= rule.min_chars
        self.fewest_hits = self.min_hits[eligible].min(initial=rule.passage_chars)
        self._index_grams(
            expand_ranges(self.first_passage[eligible], sizes[eligible] - rule.q + 1)
        )

    def _index_grams(self, offsets: np.ndarray) -> None:
        self.slot_bits = min(len(offsets).bit_length() + 4, 23)
        slots = self._slots(self.codes)[offsets]
        self.gram_offset = offsets[np.argsort(slots)]
        sizes = np.bincount(slots, minlength=2**self.slot_bits)
        self.slot_used = sizes > 0
        self.slot_start = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text, item, edits, end)`` for each passage match, possibly with duplicates.

        ``end`` is the character offset in the original text at which the match ends.
        """
        codes, source_offsets, text_ends = self._fold(texts)
        for hits in self._band_hits(codes):
            for items, passages, diagonals in self._candidates(hits):
                band, text = _find_overlapping_texts(
                    diagonals, self._span(items), text_ends
                )
                item = items[band]
                start = np.where(text > 0, text_ends[text - 1] + 1, 0)
                end = text_ends[text]
                edits, last_pos = self._align(
                    codes,
                    passages[band],
                    self.length[item],
                    diagonals[band],
                    start,
                    end,
                )
                prev_text_end = np.where(
                    text > 0, source_offsets[text_ends[text - 1]], -1
                )
                matches = np.stack(
                    [text, item, edits, source_offsets[last_pos] - prev_text_end]
                )
                yield from map(tuple, matches.T[edits <= self.budget[item]].tolist())

    def _fold(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalize and concatenate texts, returning code points, source offsets and text ends."""
        raw = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
        codes = np.where(raw < _BASIC_PLANE, self.folding.take(raw, mode="clip"), raw)
        is_extra_space = codes == _SPACE
        is_extra_space[1:] &= is_extra_space[:-1]
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        is_extra_space[ends], codes[ends] = False, _TEXT_END
        source_offsets = np.flatnonzero(~is_extra_space)
        return (
            codes[source_offsets],
            source_offsets,
            np.searchsorted(source_offsets, ends),
        )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return rolling_hashes(codes, self.rule.q) >> (32 - self.slot_bits)

    def _span(self, items: np.ndarray) -> np.ndarray:
        """Return, for each item, the number of text characters covered by a passage's band."""
        return self.length[items] + (2 << self.band_bits)

    def _band_hits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield chunks of sorted, distinct hits, packed as band (high bits) and offset (low)."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self.slot_used.take(slots))
        slots = slots[positions].astype(np.intp)
        starts = self.slot_start[slots]
        sizes = self.slot_start[slots + 1] - starts
        for start, stop in bounded_ranges(sizes, _HITS_AT_ONCE):
            # Chunks overlap by the maximum match length, so one chunk contains all hits of a match.
            chunk = slice(start, stop + self.rule.passage_chars + self.slack)
            offsets = self.gram_offset[expand_ranges(starts[chunk], sizes[chunk])]
            diagonals = np.repeat(positions[chunk], sizes[chunk]) - offsets
            hits = diagonals >> self.band_bits << _OFFSET_BITS | offsets
            hits = np.sort(np.concatenate([hits, hits - (1 << _OFFSET_BITS)]))
            yield hits[find_run_bounds(hits)[0]]

    def _candidates(
        self, hits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the item, offset and first diagonal of each passage with enough hits in a band."""
        q = self.rule.q
        lookahead = hits[self.fewest_hits - 1 :]
        first_hit = np.flatnonzero(
            lookahead - hits[: len(lookahead)] <= self.rule.passage_chars - q
        )
        offsets = hits[first_hit] & _OFFSET_MASK
        bands = hits[first_hit] - offsets
        items = np.searchsorted(self.first_passage, offsets, side="right") - 1
        last_hit = first_hit + self.min_hits[items] - 1
        # Each passage is emitted for its first hit and must extend to the last required hit.
        after_prev_hit = np.where(first_hit > 0, hits[first_hit - 1] - bands + 1, 0)
        covering_start = (
            hits.take(last_hit, mode="clip") - bands + q - self.length[items]
        )
        min_start = np.maximum.reduce(
            [after_prev_hit, covering_start, self.first_passage[items]]
        )
        counts = np.minimum(offsets, self.last_passage[items]) + 1 - min_start
        eligible = np.flatnonzero((counts > 0) & (last_hit < len(hits)))
        for start, stop in bounded_ranges(counts[eligible], _BANDS_AT_ONCE):
            chunk = eligible[start:stop]
            hit = np.repeat(chunk, counts[chunk])
            passages = expand_ranges(min_start[chunk], counts[chunk])
            yield items[hit], passages, passages + (
                bands[hit] >> _OFFSET_BITS << self.band_bits
            )

    def _align(
        self,
        codes: np.ndarray,
        passages: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance within its band and last aligned position."""
        width = 2 << self.band_bits
        positions = diagonals + np.arange(self.rule.passage_chars + width)[:, None]
        in_bounds = (positions >= text_starts) & (positions < text_ends)
        region = np.where(in_bounds, codes.take(positions, mode="clip"), _TEXT_END)
        costs = np.zeros((width, len(passages)), np.int16)
        final_costs = costs.copy()
        for row in range(self.rule.passage_chars):
            deletion_costs = costs[1:] + 1
            costs += region[row : row + width] != self.codes[passages + row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for bit in range(self.band_bits):
                n_inserts = 1 << bit
                np.minimum(
                    costs[n_inserts:],
                    costs[:-n_inserts] + n_inserts,
                    out=costs[n_inserts:],
                )
            is_complete = lengths == row + 1
            final_costs[:, is_complete] = costs[:, is_complete]
        last_pos = (
            np.clip(
                diagonals + final_costs.argmin(axis=0) + lengths,
                text_starts + 1,
                text_ends,
            )
            - 1
        )
        return final_costs.min(axis=0), last_pos


def _find_overlapping_texts(
    starts: np.ndarray, spans: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the band and text indices of every overlapping (band, text) pair."""
    first_text = np.searchsorted(text_ends, starts)
    last_text = np.minimum(
        np.searchsorted(text_ends, starts + spans), len(text_ends) - 1
    )
    counts = last_text - first_text + 1
    return np.repeat(np.arange(len(starts)), counts), expand_ranges(first_text, counts)


def _build_normalization_table() -> np.ndarray:
    """Map each Basic Multilingual Plane character to lowercase, or to a space for separators."""
    characters = map(chr, range(_BASIC_PLANE))
    normalized = (
        " " if unicodedata.category(c)[0] in "CPZ" else c.lower()[0] for c in characters
    )
    return np.fromiter(map(ord, normalized), np.uint32, _BASIC_PLANE)
