"""A suffix automaton over word hashes (Blumer et al., 1985), pruned to repeated word sequences.

The automaton is built incrementally and then packed into four flat arrays, which are cheap to serialize
and allow vectorized matching of many texts at once.
"""

from __future__ import annotations

from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from pumpjack.llm.words import salt_hashes


class SuffixAutomaton(NamedTuple):
    """Array-backed suffix automaton with initial state 0. Uses at most two states and three edges (52 bytes) per word.

    Attributes:
        edges: Sorted hashes of the (state, word) transition keys.
        targets: Target state of each edge.
        links: Suffix link of each state, pointing to the state that holds its next shorter suffixes.
        lengths: Length in words of each state's longest sequence.
    """

    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray

    def matching_statistics(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest accepted sequence ending at each word of each row."""
        match_lengths = np.zeros(len(words), np.int64)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        pos = offsets[nonempty_rows]
        end = offsets[nonempty_rows + 1]
        state = length = np.zeros(len(pos), np.int64)
        while len(pos) and len(self.edges):
            edge_keys = salt_hashes(words[pos], state).view(np.int64)
            edge_index = np.searchsorted(self.edges, edge_keys).clip(
                max=len(self.edges) - 1
            )
            found = self.edges[edge_index] == edge_keys
            suffix_link = self.links[state]
            match_lengths[pos] = length = np.where(
                found, length + 1, self.lengths[suffix_link]
            )
            # On a mismatch, follow the suffix link and retry the same word, unless already at the initial state.
            pos = pos + (found | (state == 0))
            state = np.where(found, self.targets[edge_index], suffix_link)
            active = pos < end
            pos = pos[active]
            end = end[active]
            state = state[active]
            length = length[active]
        return match_lengths

    def maximal_matches(
        self, words: np.ndarray, offsets: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each match of at least `min_words` that is not contained in a longer one."""
        match_lengths = self.matching_statistics(words, offsets)
        match_ends = np.flatnonzero(
            (match_lengths >= min_words) & (np.diff(match_lengths, append=0) != 1)
        )
        return match_ends + 1 - match_lengths[match_ends], match_lengths[match_ends]


def build_repeat_automaton(
    words: np.ndarray, offsets: np.ndarray, row_counts: np.ndarray
) -> SuffixAutomaton:
    """Build an automaton accepting word sequences that occur at least twice, with rows weighted by `row_counts`."""
    builder = _AutomatonBuilder()
    word_list = words.tolist()
    prefix_states = [
        state
        for start, end in pairwise(offsets.tolist())
        for state in builder.add(word_list[start:end])
    ]
    links = np.array([0, *builder.links[1:]])
    n_states = len(builder.links)

    # A state's sequences occur once per prefix ending in that state, plus at least once per incoming suffix link.
    prefix_counts = np.bincount(
        prefix_states, np.repeat(row_counts, np.diff(offsets)), n_states
    )
    state_mask = prefix_counts + np.bincount(links, minlength=n_states) >= 2
    state_mask[0] = True
    new_ids = np.cumsum(state_mask, dtype=np.int32) - 1

    sources = np.repeat(new_ids, np.fromiter(map(len, builder.edges), np.intp))
    labels = np.fromiter(chain.from_iterable(builder.edges), np.uint64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, builder.edges)), np.intp)
    edge_mask = state_mask[targets]
    edges = salt_hashes(labels[edge_mask], sources[edge_mask]).view(np.int64)
    order = np.argsort(edges)
    lengths = np.array(builder.lengths, np.int32)
    return SuffixAutomaton(
        edges[order],
        new_ids[targets[edge_mask][order]],
        new_ids[links[state_mask]],
        lengths[state_mask],
    )


class _AutomatonBuilder:
    """Online builder for a generalized suffix automaton over multiple sequences."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def add(self, sequence: list[int]) -> list[int]:
        """Insert a sequence and return the state of each of its prefixes."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        last, prefix_states = 0, []
        for word in sequence:
            if word in edges[last]:
                last = self._exact_successor(last, word)
            else:
                suffix, last = last, len(edges)
                edges.append({})
                links.append(0)
                lengths.append(lengths[suffix] + 1)
                while suffix >= 0 and word not in edges[suffix]:
                    edges[suffix][word] = last
                    suffix = links[suffix]
                if suffix >= 0:
                    links[last] = self._exact_successor(suffix, word)
            prefix_states.append(last)
        return prefix_states

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the successor of `state` on `word`, cloning it if its length exceeds `lengths[state] + 1`."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = clone
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = links[state]
        return clone
