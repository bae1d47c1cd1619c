"""SentencePiece vocabulary and the lattice of all possible tokenizations of a batch of text segments."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, count, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from pumpjack.llm.buffers import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    is_code_point_start,
)
from pumpjack.llm.merges import MergeRules

SPACE_MARK = "▁"
# Segment terminator. This byte never occurs in UTF-8, so no piece can match across it.
STOP_BYTE = 0xFF
# Scores are quantized to this step so that sums are exact and ties do not depend on summation order.
SCORE_STEP = 2.0**-16
BYTE_PENALTY = 10.0
# Comparable to the cost of ten of the rarest pieces, which exceeds any gain from tokenizing a word differently.
UNMERGED_PENALTY = 128.0

# Maps each node to its incoming edges, as (start node, piece id, score, forward score of the start node).
IncomingEdges = dict[int, list[tuple[int, int, float, float]]]


class PieceModel:
    """The pieces of a lossless model, one with byte fallback that does not normalise text, in a byte trie.

    A unigram model's scores are used as they are. A BPE model holds merge ranks instead of
    probabilities. Its pieces get the log probabilities of Zipf's law by their order, and the ranks become `merges`.
    """

    def __init__(self, model_proto: bytes) -> None:
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(model.get_piece_size()))
        self.unknown = model.unk_id()
        self.byte_pieces = np.int32(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        sample_text = "A  ﬁ\n "
        normalized = model.normalize(sample_text).replace(SPACE_MARK, " ")
        if (
            self.unknown in self.byte_pieces
            or normalized.removeprefix(" ") != sample_text
        ):
            raise ValueError(
                "the model must have byte fallback and must not normalise text"
            )
        self.adds_space = normalized != sample_text

        normal_ids = [
            i
            for i in ids
            if not (model.is_control(i) or model.is_unused(i) or model.is_byte(i))
        ]
        normal_ids.remove(self.unknown)
        piece_bytes = {
            i: model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in normal_ids
        }
        surfaces = piece_bytes | {
            int(i): bytes([byte]) for byte, i in enumerate(self.byte_pieces)
        }
        surfaces[self.unknown] = "�".encode()
        self.surfaces = pa.array([surfaces.get(i, b"") for i in ids], pa.large_binary())
        self.sizes = np.int32([len(surfaces.get(i, b"")) for i in ids])
        texts = [piece_bytes.get(i, b"").decode() for i in ids]
        self.is_character = np.array([len(text) == 1 for text in texts])

        scores = np.float64([model.get_score(i) for i in normal_ids])
        self.merges = None
        if (scores == scores.round()).all():
            self.merges = MergeRules(
                texts, {texts[i]: model.get_score(i) for i in normal_ids}
            )
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        self.scores = np.full(len(ids), scores.min() - BYTE_PENALTY)
        self.scores[normal_ids] = scores
        self.scores = (self.scores / SCORE_STEP).round() * SCORE_STEP
        self._index(piece_bytes)

    def _index(self, piece_bytes: dict[int, bytes]) -> None:
        transitions: dict[int, int] = {}
        terminal_states = []
        for encoded in piece_bytes.values():
            state = 0
            for byte in encoded:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            terminal_states.append(state)
        self.trie = np.zeros(
            (len(transitions) + 1) * 256, np.min_scalar_type(len(transitions))
        )
        self.trie[list(transitions)] = list(transitions.values())
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[terminal_states] = list(piece_bytes)
        self._joined = np.zeros(256 * 256, bool)
        self._joined[
            [
                left * 256 + right
                for text in piece_bytes.values()
                for left, right in pairwise(text)
            ]
        ] = True

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return segment offsets, splitting texts at character boundaries whose byte pair occurs in no piece."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            data[:-1].astype(np.uint16) * 256 + data[1:]
        ) & is_code_point_start(data[1:])
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece in STOP_BYTE-terminated segments, with byte fallback for OOV characters."""
        is_char_start = is_code_point_start(data)
        positions = np.flatnonzero(is_char_start)
        states = np.zeros(len(positions), np.intp)
        matches_by_depth = []
        for depth in count():
            states = self.trie.take(states * 256 + data[depth:].take(positions))
            active = np.flatnonzero(states > 0)
            positions = positions[active]
            states = states[active].astype(np.intp)
            pieces = self.piece_at.take(states)
            terminal = np.flatnonzero(pieces >= 0)
            matches_by_depth.append((positions[terminal], pieces[terminal]))
            if not len(positions):
                break
        starts, pieces = map(np.concatenate, zip(*matches_by_depth))
        char_index = np.cumsum(is_char_start) - 1
        in_vocab = np.zeros(len(data), bool)
        in_vocab[char_index[starts[self.is_character[pieces]]]] = True
        oov_positions = np.flatnonzero(~in_vocab[char_index] & (data != STOP_BYTE))
        return np.concatenate([starts, oov_positions]), np.concatenate(
            [pieces, self.byte_pieces[data[oov_positions]]]
        )


class Lattice:
    """Tokenization lattice over non-empty segments, with byte positions as nodes and pieces as edges.

    `forward` holds each node's Viterbi score: the best score of any path from the start of its segment.
    Ties are broken in favor of the path with the longest last piece. With a BPE model, an edge is penalized
    by UNMERGED_PENALTY unless its piece is the last one in the BPE encoding of the text up to its end node.
    """

    def __init__(
        self, model: PieceModel, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        node_offsets = offsets + np.arange(len(offsets))
        self._last = node_offsets[1:] - 1
        self._segment = offsets_to_row_indices(node_offsets)
        node_depths = concat_ranges(0, np.diff(node_offsets))
        starts, pieces = model.matches(np.insert(data, offsets[1:], STOP_BYTE))
        edge_depths = node_depths[starts].astype(
            np.min_scalar_type(node_depths.max(initial=0))
        )
        order = np.argsort(edge_depths, kind="stable")
        self._start = starts[order]
        self._piece = pieces[order]
        self._end, self._score = (
            self._start + model.sizes[self._piece],
            model.scores[self._piece],
        )

        self.forward = np.where(node_depths == 0, 0.0, -np.inf)
        best_edge = self._relax(model, lengths_to_offsets(np.bincount(edge_depths)))
        on_path = np.zeros(len(node_depths), bool)
        frontier = self._last
        while len(frontier):
            on_path[frontier] = True
            frontier = self._start[best_edge[frontier]]
            frontier = frontier[node_depths[frontier] > 0]

        self.best_scores = self.forward[self._last]
        self.best_pieces = self._piece[best_edge[on_path]]
        self.best_offsets = lengths_to_offsets(row_sums(on_path, node_offsets))
        is_alternative = on_path[self._end]
        is_alternative[best_edge[on_path]] = False
        self.regrets = self._least_losses(np.flatnonzero(is_alternative))

    def _relax(self, model: PieceModel, depth_offsets: np.ndarray) -> np.ndarray:
        """Fill `forward` for all segments. Edges of equal start depth never share an end node, so they are batched."""
        best_edge = np.zeros(len(self.forward), np.intp)
        last_merged = np.full(len(self.forward), model.unknown)
        for low, high in pairwise(depth_offsets.tolist()):
            starts = self._start[low:high]
            ends = self._end[low:high]
            pieces = self._piece[low:high]
            if model.merges:
                is_merged = model.merges.allow(last_merged[starts], pieces)
                last_merged[ends[is_merged]] = pieces[is_merged]
                self._score[low:high] -= UNMERGED_PENALTY * ~is_merged
            scores = self.forward[starts] + self._score[low:high]
            (improved,) = (scores > self.forward[ends]).nonzero()
            self.forward[ends[improved]], best_edge[ends[improved]] = (
                scores[improved],
                improved + low,
            )
        return best_edge

    def _least_losses(self, alternative_edges: np.ndarray) -> np.ndarray:
        """Return the score gap between each segment's best and second-best paths, or infinity if it has only one."""
        ends = self._end[alternative_edges]
        gaps = (
            self.forward[ends]
            - self.forward[self._start[alternative_edges]]
            - self._score[alternative_edges]
        )
        min_gaps = np.full(len(self._last), np.inf)
        np.minimum.at(min_gaps, self._segment[ends], gaps)
        return min_gaps

    def incoming(self, segments: np.ndarray) -> IncomingEdges:
        """Return the edges of the given segments grouped by end node, for use by `search`."""
        is_selected = np.zeros(len(self._last), bool)
        is_selected[segments] = True
        edges = np.flatnonzero(is_selected[self._segment][self._end])
        starts = self._start[edges]
        columns = starts, self._piece[edges], self._score[edges], self.forward[starts]
        incoming = defaultdict(list)
        for end, edge in zip(
            self._end[edges].tolist(), zip(*(column.tolist() for column in columns))
        ):
            incoming[end].append(edge)
        return incoming

    def search(
        self, segments: np.ndarray, incoming: IncomingEdges, n_best: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the n-best paths through a sequence of segments, best first, as (score, pieces per segment).

        Runs a backward A* search. Each hypothesis is ranked by its suffix score plus the forward score of
        its current node. This heuristic is exact, so the agenda can be pruned to the number of paths
        that remain to be yielded.
        """
        last_nodes = self._last[segments].tolist()
        prefix_scores = list(
            accumulate(self.best_scores[segments].tolist(), initial=0.0)
        )
        agenda = [(prefix_scores[-1], 0.0, len(last_nodes) - 1, last_nodes[-1], None)]
        while agenda:
            _, suffix_score, segment_idx, node, tail = agenda.pop(0)
            if node not in incoming and segment_idx == 0:
                path: list[list[int]] = [[] for _ in last_nodes]
                while tail:
                    segment_idx, piece, tail = tail
                    path[segment_idx].append(piece)
                yield suffix_score, path
                n_best -= 1
                continue
            if node not in incoming:
                segment_idx, node = segment_idx - 1, last_nodes[segment_idx - 1]
            expanded = [
                (
                    suffix_score + score + forward + prefix_scores[segment_idx],
                    suffix_score + score,
                    segment_idx,
                    start,
                    (segment_idx, piece, tail),
                )
                for start, piece, score, forward in incoming[node]
            ]
            agenda = sorted(expanded + agenda, key=itemgetter(0), reverse=True)[:n_best]
