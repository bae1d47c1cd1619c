"""N-best SentencePiece encoding and decoding.

No piece crosses a segment boundary, so a text's lattice is a chain of small segments, and the forward pass
runs once per distinct segment in a chunk. The N best paths can differ from the best path only in the N - 1
segments with the lowest regret (the score gap to their second-best path), so the backward search visits only those.

The best path matches SentencePiece's own encoding for both unigram and BPE models. The only exception is a literal
U+2581 (the whitespace marker), which is encoded as byte pieces so that it does not decode to a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    get,
    make_valid_utf8,
    reverse,
    size,
)

from pumpjack.llm.buffers import (
    binary_array,
    chunk_slices,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    text_bytes,
)
from pumpjack.llm.frames import map_texts, sanitize_text
from pumpjack.llm.lattice import Lattice, PieceModel
from pumpjack.llm.vocabularies import read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
ENCODED_SCHEMA = """
    ids array<int>, n_pieces long, score double,
    alternatives array<struct<score double, edits array<struct<start int, length int, ids array<int>>>>>,
    round_trip boolean
"""


def encode(
    docs: DataFrame, model_path: str | None = None, n_best: int = 4
) -> DataFrame:
    """Encode each document without a shuffle, returning doc_id, ids, n_pieces, score, alternatives and round_trip.

    `ids` is the best segmentation and `score` is the sum of its piece scores. `alternatives` holds up to
    `n_best` - 1 further segmentations, best first. Each is stored as a list of edits to `ids`; use
    `segmentation` to reconstruct it. `round_trip` is true if decoding `ids` reproduces the text.

    Null or empty text produces no pieces. Long texts are not truncated. Score ties are broken deterministically,
    based only on the text. Null ids and duplicate rows pass through, and other columns are ignored.
    Empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    serialized_model = read_vocabulary(model_path, DEFAULT_MODEL)
    texts = docs.select("doc_id", sanitize_text())
    return map_texts(
        texts,
        lambda: partial(_encode, PieceModel(serialized_model), n_best),
        ENCODED_SCHEMA,
    )


def segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's segmentation at `rank` (1 is the best), or null if there is none."""
    if rank == 1:
        return col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(
        reverse(get("alternatives", rank - 2)["edits"]), col("ids"), apply_edit
    )


def decode(ids: Column, model_path: str | None = None) -> Column:
    """Decode an array of piece ids to text.

    Null arrays and control pieces produce no text. Null or unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    serialized_model = read_vocabulary(model_path, DEFAULT_MODEL)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(serialized_model)
        for id_lists in batches:
            counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            texts = [pa.array([], pa.large_binary())]
            for chunk in chunk_slices(counts):
                piece_ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
                piece_ids = np.where(
                    (piece_ids >= 0) & (piece_ids < len(model.sizes)),
                    piece_ids,
                    model.unknown,
                )
                texts.append(
                    _decode(model, piece_ids, lengths_to_offsets(counts[chunk]))
                )
            yield pa.concat_arrays(texts).cast(pa.binary())

    return make_valid_utf8(decode_batches(ids).cast("string"))


def _decode(model: PieceModel, piece_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data, starts = text_bytes(model.surfaces.take(piece_ids))
    texts = binary_array(data, starts[offsets])
    if not model.adds_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def _encode(model: PieceModel, n_best: int, texts: pa.Array) -> list:
    data, offsets = text_bytes(texts)
    if model.adds_space:
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
    boundaries = model.cuts(data, offsets)
    dict_encoded = binary_array(data, boundaries).dictionary_encode()
    segment_ids = dict_encoded.indices.to_numpy().astype(np.intp)
    text_segment_offsets = np.searchsorted(boundaries, offsets)
    lattice = Lattice(model, *text_bytes(dict_encoded.dictionary))

    piece_counts = np.diff(lattice.best_offsets)[segment_ids]
    piece_ids = lattice.best_pieces[
        concat_ranges(lattice.best_offsets[segment_ids], piece_counts)
    ]
    segment_piece_offsets = lengths_to_offsets(piece_counts)
    text_piece_offsets = segment_piece_offsets[text_segment_offsets]
    scores = row_sums(
        lattice.best_scores[segment_ids], text_segment_offsets, np.float64
    )

    regrets = lattice.regrets[segment_ids]
    candidates = [
        start + _lowest_regret_segments(regrets[start:end], n_best - 1)
        for start, end in pairwise(text_segment_offsets)
    ]
    incoming = lattice.incoming(segment_ids[np.concatenate(candidates)])
    alternatives = [
        (
            _paths_to_edits(
                lattice.search(segment_ids[indices], incoming, n_best),
                segment_piece_offsets[indices] - text_start,
                score,
            )
            if len(indices)
            else []
        )
        for indices, text_start, score in zip(
            candidates, text_piece_offsets, scores.tolist()
        )
    ]
    round_trip = pc.equal(
        _decode(model, piece_ids, text_piece_offsets), texts.cast(pa.large_binary())
    )
    return [
        list_array(piece_ids, text_piece_offsets),
        np.diff(text_piece_offsets),
        scores,
        alternatives,
        round_trip,
    ]


def _lowest_regret_segments(regrets: np.ndarray, limit: int) -> np.ndarray:
    """Return the sorted indices of up to `limit` lowest-regret segments, skipping those with only one path."""
    indices = np.flatnonzero(np.isfinite(regrets))
    if len(indices) > limit:
        indices = np.flatnonzero(regrets <= np.partition(regrets, limit)[limit])
    return np.sort(indices[np.argsort(regrets[indices], kind="stable")[:limit]])


def _paths_to_edits(
    paths: Iterator[tuple[float, list[list[int]]]],
    starts: np.ndarray,
    text_score: float,
) -> list:
    best_score, best_path = next(paths)
    best_segments = list(zip(starts.tolist(), best_path))
    return [
        (
            text_score + score - best_score,
            [
                (start, len(old), new)
                for (start, old), new in zip(best_segments, path)
                if new != old
            ],
        )
        for score, path in paths
    ]
