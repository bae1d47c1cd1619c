"""Determine which pieces can be adjacent in a BPE encoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of
that pair's text. This local rule lets a lattice search find the model's encoding without running BPE on the input.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

# Prime, so that pair keys are distributed evenly across the cache slots.
CACHE_SLOTS = 2_097_143
NEVER = -math.inf
# Placeholder for a piece with no text. Valid text never contains a lone surrogate, so it cannot be merged.
NO_TEXT_SENTINEL = "\ud800"


class MergeRules:
    """BPE merge rules. `texts` is indexed by id (empty for byte and control pieces); higher `priorities` merge first."""

    def __init__(self, texts: Sequence[str], priorities: Mapping[str, float]) -> None:
        self._texts, self._priorities = texts, priorities
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._known = np.full(CACHE_SLOTS, -1)

    def allow(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return whether each piece can follow its predecessor. Cache entries pack a pair key with the result in the low bit."""
        pair_keys = prev_pieces * len(self._texts) + pieces
        entries = self._known[pair_keys % CACHE_SLOTS]
        (cache_misses,) = (entries >> 1 != pair_keys).nonzero()
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = 2 * new_keys + [
                self._stay_apart(*divmod(key, len(self._texts)))
                for key in new_keys.tolist()
            ]
            self._known[new_keys % CACHE_SLOTS], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _stay_apart(self, prev_piece: int, piece: int) -> bool:
        """Replay both pieces' merges in priority order and check that no cross-boundary merge takes precedence."""
        left_steps = iter(self._history(prev_piece))
        right_steps = iter(self._history(piece))
        (_, left_symbol, left_priority), (right_symbol, _, right_priority) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_priority = self._priorities.get(left_symbol + right_symbol, NEVER)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == NEVER:
                return right_symbol == (self._texts[piece] or NO_TEXT_SENTINEL)
            if left_priority >= right_priority:
                _, left_symbol, left_priority = next(left_steps)
            else:
                right_symbol, _, right_priority = next(right_steps)

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return the BPE merge steps for a piece's text, as (first symbol, last symbol, next merge priority)."""
        if piece not in self._histories:
            symbols = list(self._texts[piece] or NO_TEXT_SENTINEL)
            steps = []
            while not steps or steps[-1][-1] != NEVER:
                priorities = [
                    *(
                        self._priorities.get(left + right, NEVER)
                        for left, right in pairwise(symbols)
                    ),
                    NEVER,
                ]
                merge_idx = priorities.index(max(priorities))
                steps.append((symbols[0], symbols[-1], priorities[merge_idx]))
                symbols[merge_idx : merge_idx + 2] = [
                    "".join(symbols[merge_idx : merge_idx + 2])
                ]
            self._histories[piece] = steps
        return self._histories[piece]
