"""Content-defined chunking of texts into passages, so that identical word windows can be shuffled to one partition.

A window's anchor is the minimum hash of the shorter n-grams it contains (winnowing; Schleimer et al., 2003),
so identical windows have the same anchor. A passage is a run of windows whose anchor comes from the same position.
Every window belongs to exactly one passage, and no passage contains duplicate windows.
"""

from __future__ import annotations

import numpy as np

from pumpjack.llm.buffers import lengths_to_offsets, concat_ranges
from pumpjack.llm.words import GOLDEN, Words, mix64


def anchor_length(window_size: int) -> int:
    """Return the anchor length in words. Shorter anchors give fewer passages, but more collisions between windows."""
    return (window_size + 2) // 3


class Passages:
    """The passages in a chunk of texts. `firsts` holds word indices into the chunk, and `rows` holds text indices."""

    def __init__(self, words: Words, window_size: int) -> None:
        # Polynomial rolling hash: the rescaled difference of two prefix sums hashes any word span in constant time.
        prefix_sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(words.hashes * _powers(GOLDEN, len(words.hashes))),
            ]
        )
        inverse_powers = _powers(pow(int(GOLDEN), -1, 2**64), len(prefix_sums))
        anchor_size = anchor_length(window_size)
        ngram_hashes = mix64(
            (prefix_sums[anchor_size:] - prefix_sums[:-anchor_size])
            * inverse_powers[:-anchor_size]
        )

        starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window_size + 1, 0)
        )
        anchors = _sliding_min(ngram_hashes, window_size - anchor_size + 1)[starts]
        is_passage_start = (
            (words.place[starts] == 0)
            | (anchors != np.roll(anchors, 1))
            | (anchors == ngram_hashes[starts - 1])
        )
        self.firsts = starts[is_passage_start]
        self.sizes = (
            np.diff(np.flatnonzero(is_passage_start), append=len(starts))
            + window_size
            - 1
        )
        self.rows = np.searchsorted(words.offsets, self.firsts, side="right") - 1
        self.anchors = anchors[is_passage_start].view(np.int64)
        self.digests = mix64(
            (prefix_sums[self.firsts + self.sizes] - prefix_sums[self.firsts])
            * inverse_powers[self.firsts]
        ).view(np.int64)


def gather_passage_words(
    words: Words, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of the given passages and the offsets that delimit them."""
    return words.hashes[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
