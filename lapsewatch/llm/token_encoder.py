"""Batch encoding of texts to token ids with a tokenizer from the ``tokenizers`` library.

A byte-level tokenizer never lets a token span a boundary from non-whitespace to whitespace, or from
a letter to punctuation. Texts can therefore be split at those boundaries into pieces, mostly single
words, and each distinct piece encoded once. The ids are identical to those from encoding the whole
text. Other tokenizers fall back to encoding whole texts.
"""

import codecs
import json
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from lapsewatch.llm.arrays import iter_text_slices, iter_utf8_bytes

_SLICE_BYTES = 2**21
_MAX_REMEMBERED_BYTES = 2**23
_PIECES_PER_CALL = 200
_BLANKS, _PUNCTUATION = b" \n", b".,!"
_WORDS_PER_CALL = 32
# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


class TokenEncoder:
    """Encode texts without special tokens, truncation or padding, caching the ids of each piece.

    The cache is cleared on pickling, so each task starts with an empty one.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.by_pieces = _is_plain_byte_level(self.tokenizer, vocabulary)
        self.separator_id = _separator_id(self.tokenizer, vocabulary)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def __getstate__(self) -> dict:
        self._forget()
        return vars(self)

    @property
    def largest_id(self) -> int:
        return len(self.token_bytes) - 1

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's ids. Nulls yield empty arrays, and invalid UTF-8 decodes to U+FFFD."""
        for text_slice in iter_text_slices(texts, _SLICE_BYTES):
            values = [
                text.decode(errors="replace").encode()
                for text in iter_utf8_bytes(text_slice)
            ]
            if self.by_pieces:
                yield from self._encode_by_pieces(values)
            else:
                yield from (np.array(self._ids(text), np.uint32) for text in values)

    def close(self) -> None:
        """Release all memory to the OS, since the Python worker outlives the task."""
        self._forget()
        del self.tokenizer
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    def _encode_by_pieces(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        )
        pieces = pieces.dictionary_encode()
        encoded = self._look_up(pieces.dictionary).take(pieces.indices)
        ids = encoded.values.to_numpy()
        id_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        return (ids[start:stop] for start, stop in pairwise(id_offsets.tolist()))

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if self.known_pieces.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        # index_in hashes its second argument on every call, so pass the smaller array there.
        matches = pc.index_in(self.known_pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_pieces) + np.arange(
            len(uncached)
        )
        self.known_pieces = pa.concat_arrays([self.known_pieces, uncached])
        self.known_ids = pa.concat_arrays([self.known_ids, self._encode_new(uncached)])
        return self.known_ids.take(cache_indices)

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        if self.separator_id is None:
            return self._split_and_merge(pieces)
        is_plain = pc.match_substring_regex(pieces.cast(pa.large_string()), _PLAIN_WORD)
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        parts = [
            self._merge(pieces.filter(is_plain)),
            self._split_and_merge(pieces.filter(~is_plain)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode plain words, delimiting them with NUL bytes to skip costly pre-tokenization."""
        bpe_tokenizer = Tokenizer(self.tokenizer.model)
        symbols = _byte_symbols()
        words = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            joined = b"\0".join(words[start : start + _WORDS_PER_CALL]) + b"\0"
            text, _ = codecs.charmap_decode(joined, "strict", symbols)
            ids += bpe_tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.uint32)
        separator_indices = np.flatnonzero(ids == self.separator_id)
        offsets = np.concatenate(
            [[0], separator_indices - np.arange(len(separator_indices))]
        )
        return pa.LargeListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    def _split_and_merge(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in batches joined at safe boundaries, then split the ids by byte length."""
        data = b"".join(pieces.to_numpy(zero_copy_only=False))
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(pieces).to_numpy())])
        is_batch_start = ~_safe_split_mask(data)[bounds]
        is_batch_start[::_PIECES_PER_CALL] = True
        batches = (
            data[start:stop]
            for start, stop in pairwise(bounds[is_batch_start].tolist())
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.uint32)
        offsets = np.searchsorted(np.cumsum(self.token_bytes[ids]), bounds, "right")
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _forget(self) -> None:
        self.known_pieces = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], pa.large_list(pa.uint32()))


def _is_plain_byte_level(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    if tokenizer.normalizer or not isinstance(tokenizer.pre_tokenizer, ByteLevel):
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens_are_split_safe = all(
        token.content.isascii()
        and not set(token.content.encode()) & set(_BLANKS + _PUNCTUATION)
        and not (token.lstrip or token.rstrip)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and added_tokens_are_split_safe
    )


def _separator_id(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> int | None:
    """Return the NUL byte's id if words are encoded by BPE merges alone and none includes NUL."""
    model = tokenizer.model
    nul_symbol = _byte_symbols()[0]
    is_safe_separator = (
        isinstance(model, BPE)
        and not (model.ignore_merges or model.dropout)
        and not any(nul_symbol in token for token in vocabulary if token != nul_symbol)
        and not any(
            t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return vocabulary.get(nul_symbol) if is_safe_separator else None


def _byte_symbols() -> str:
    """Map each byte to itself if printable, otherwise to the next free code point from U+0100."""
    alphabet = set(ByteLevel.alphabet())
    free_codes = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte) in alphabet else next(free_codes)) for byte in range(256)
    )


def _safe_split_mask(text: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(text)``, marking those no token can possibly span."""
    data = np.frombuffer(text, np.uint8)
    ends_letter = (data | 0x20) - ord("a") < 26
    # These UTF-8 lead bytes only start non-whitespace characters.
    ends_non_space = (data > 0x20) & (data < 0x7F)
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_non_space[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    is_boundary = np.zeros(len(data) + 1, bool)
    for preceding_mask, delimiters in (
        (ends_non_space, _BLANKS),
        (ends_letter, _PUNCTUATION),
    ):
        for delimiter in delimiters:
            is_boundary[1:-1] |= preceding_mask[:-1] & (data[1:] == delimiter)
    return is_boundary
