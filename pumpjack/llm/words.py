"""Hash the words and word n-grams of a chunk of texts to 64-bit values that are deterministic across machines."""

from __future__ import annotations

import numpy as np

from pumpjack.llm.buffers import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MULTIPLIER, SECOND_MULTIPLIER = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
LOW_BYTE_MASKS = np.uint64([(1 << 8 * count) - 1 for count in range(9)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Combine each hash with its integer salt into a new hash."""
    return mix64(hashes + salts.astype(np.uint64, copy=False) * GOLDEN)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    block_indices = concat_ranges(1, tail_block_counts)
    block_starts = np.repeat(starts[long_spans], tail_block_counts) + 8 * block_indices
    tail_blocks = (
        uint64_view[block_starts]
        & LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], tail_block_counts) - block_starts, 8)
        ]
    )
    hashes[long_spans] += row_sums(
        salt_hashes(mix64(tail_blocks), block_indices),
        lengths_to_offsets(tail_block_counts),
        np.uint64,
    )
    return salt_hashes(hashes, lengths)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_ascii_upper(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII uppercase letters."""
    return (data >= ord("A")) & (data <= ord("Z"))


def fold_case(data: np.ndarray) -> np.ndarray:
    """Convert ASCII uppercase letters to lowercase."""
    return data | (is_ascii_upper(data).view(np.uint8) * 0x20)


class Words:
    """The words of a chunk of texts, in order. `offsets` marks text boundaries; `place` is the zero-based index in a text."""

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray) -> None:
        in_word = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.hashes = hash_spans(
            data, self.starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1
        )
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.place = concat_ranges(0, self.counts)

    def ngrams(self, max_n: int) -> list[np.ndarray]:
        """Return the hash of the n-gram ending at each word for n from 1 to `max_n`, truncated at the start of a text."""
        ngram_hashes = [mix64(self.hashes)]
        first_words = self.offsets[:-1][self.counts > 0]
        while len(ngram_hashes) < max_n:
            prefix_hashes = np.roll(ngram_hashes[-1], 1)
            prefix_hashes[first_words] = 0
            ngram_hashes.append(salt_hashes(self.hashes, prefix_hashes))
        return ngram_hashes


def count_occurrences_per_row(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the number of times each hash occurs within its row."""
    _, inverse, counts = np.unique(
        salt_hashes(hashes, offsets_to_row_indices(offsets)),
        return_inverse=True,
        return_counts=True,
    )
    return counts[inverse]
