"""Tokenisation of text batches into flat NumPy arrays, and rolling hashes of word sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from daybook.llm.batches import lengths_to_offsets

# Two odd 64-bit multipliers, which give two independent fingerprints of a word sequence.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def byte_class(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


NON_SPACE_BYTES = ~byte_class(b" \t\n\v\f\r")


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective hash mixer to 64-bit integers; each seed gives a different permutation."""
    mixed = values.astype(np.uint64) + np.uint64(seed * HASH_BASES[0] % 2**64)
    for _ in range(2):
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(HASH_BASES[1])
    return (mixed ^ mixed >> np.uint64(32)).view(np.int64)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 ``data``, split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions, true within any range ``[start, start + length)``."""
    start_counts = np.bincount(np.maximum(starts, 0), minlength=size + 1)
    return (
        np.cumsum(start_counts - np.bincount(starts + length, minlength=size + 1))[
            :size
        ]
        > 0
    )


class Words:
    """The words of a batch of texts, indexed consecutively across all texts.

    A word is a run of ``word_bytes``, and its batch-wide index is called its *site*. A null text
    has no words.

    Attributes:
        data: the concatenated bytes of the texts, each followed by a line feed.
        text_offsets: the byte offsets of the texts in ``data``.
        starts, ends: the start and end byte offsets of each word in ``data``.
        offsets, counts: the word offsets of the texts, and the word count of each text.
        rows: the index of the text that each word belongs to.
        vocabulary, codes: the distinct words, and each word's index in the vocabulary.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: np.ndarray = NON_SPACE_BYTES
    ) -> None:
        terminated = pc.binary_join_element_wise(
            pc.fill_null(texts.cast(pa.string()), ""), "", "\n"
        )
        self.text_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(
            terminated.buffers()[2], np.uint8, self.text_offsets[-1]
        )
        is_word_byte = word_bytes[self.data]
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)
        encoded = to_string_array(
            self.data[is_word_byte], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def __len__(self) -> int:
        return len(self.codes)

    def window_sites(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window that lies within one text."""
        end_rows = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words per text, given a boolean mask or word indices."""
        return np.bincount(self.rows[selection], minlength=len(self.counts))


class RollingHash:
    """64-bit fingerprints of word sequences, O(1) per sequence and consistent across batches."""

    def __init__(self, words: Words, base: int = HASH_BASES[0]) -> None:
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        powers = np.cumprod(np.full(len(words), base, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(hashes[words.codes] * powers))
        self._shifts = np.cumprod(np.full(len(words), pow(base, -1, 2**64), np.uint64))

    def __call__(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the fingerprint of the ``length`` words beginning at each index in ``starts``."""
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts]
        )
