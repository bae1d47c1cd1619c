"""A hash-partitioned, corpus-wide n-gram count table, and the join that returns its counts to each document block.

Most n-grams in a corpus are rare, so one row per n-gram would shuffle many times the size of the text. Instead,
each row is a table slice: the sorted 64-bit keys of one hash range and their counts, as two packed columns.
Each block of documents pre-aggregates its n-grams, so frequent words cause no skew.
Spark groups the slices by hash range. Summing them produces that partition of the count table, and looking up
each slice in the partition produces the counts to return to the slice's block, in key order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from pumpjack.llm.frames import group_round_robin

SLICES_SCHEMA = "target int, origin int, keys binary, counts binary"
RESPONSES_SCHEMA = "target int, origin int, counts binary"


@dataclass(frozen=True)
class HashRanges:
    """A hash-range partitioning with `fan_out ** levels` ranges, as many as there are document blocks.

    Splitting a block's table into millions of slices would leave one key per slice. With many blocks, the tables
    are therefore aggregated in several levels. Each level splits every range `fan_out` ways and merges as many slices.
    """

    fan_out: int
    levels: int

    @classmethod
    def at_least(cls, min_size: int, max_fan_out: int) -> HashRanges:
        """Create a partitioning with at least `min_size` ranges, using as few levels as possible."""
        levels = max(1, math.ceil(math.log(min_size, max_fan_out)))
        return cls(math.ceil(min_size ** (1 / levels)), levels)

    @property
    def size(self) -> int:
        """The number of blocks, which is also the number of partitions at each level."""
        return self.fan_out**self.levels

    def dealt(self, df: DataFrame, id_col: str) -> GroupedData:
        """Group rows by the block or partition id in `id_col`."""
        return group_round_robin(df, id_col, self.size)

    def cut(
        self, origin: int, level: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Split the count table of a block (level 0) or a partition (higher levels) into SLICES_SCHEMA rows."""
        first_range = origin % self.fan_out**level * self.fan_out
        bounds = np.uint64(
            [
                ((first_range + i) << 64) // self.fan_out ** (level + 1)
                for i in range(self.fan_out)
            ]
        )
        spans = enumerate(
            pairwise([*np.searchsorted(keys, bounds).tolist(), len(keys)])
        )
        target_spans = {
            (origin * self.fan_out + i) % self.size: slice(*span)
            for i, span in spans
            if span[0] < span[1]
        }
        return pa.table(
            {
                "target": np.int32(list(target_spans)),
                "origin": np.full(len(target_spans), origin, np.int32),
                "keys": [
                    _pack(np.diff(keys[span], prepend=np.uint64(0)))
                    for span in target_spans.values()
                ],
                "counts": [_pack(counts[span]) for span in target_spans.values()],
            }
        )


def join_counts(slices: DataFrame, ranges: HashRanges, level: int = 1) -> DataFrame:
    """Return one RESPONSES_SCHEMA row per slice, addressed to its origin, with the corpus-wide count of each key."""
    partitions = ranges.dealt(slices, "target")
    if level == ranges.levels:
        return partitions.applyInArrow(
            lambda group: _PartitionCounts(group).answers(), RESPONSES_SCHEMA
        )

    def split_partition(group: pa.Table) -> pa.Table:
        partition = _PartitionCounts(group)
        return ranges.cut(partition.number, level, partition.keys, partition.counts)

    totals = ranges.dealt(
        join_counts(
            partitions.applyInArrow(split_partition, SLICES_SCHEMA), ranges, level + 1
        ),
        "target",
    )
    return partitions.cogroup(totals).applyInArrow(
        lambda group, responses: _PartitionCounts(group).answers(
            unpack_counts(responses)
        ),
        RESPONSES_SCHEMA,
    )


def unpack_counts(responses: pa.Table) -> np.ndarray:
    """Unpack the counts from all responses to one table's slices, in that table's key order."""
    return np.concatenate(
        [_unpack(packed) for packed in responses.sort_by("origin")["counts"]]
    ).astype(np.int64)


def count_distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. Sorts `keys` in place to avoid a copy."""
    keys.sort()
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    keys = keys[is_boundary[:-1]]
    return keys, np.diff(np.flatnonzero(is_boundary))


class _PartitionCounts:
    """N-gram counts summed over all slices of one hash range."""

    def __init__(self, slices: pa.Table) -> None:
        self.number = slices["target"][0].as_py()
        self._origins = slices["origin"]
        slice_keys = [np.cumsum(_unpack(packed)) for packed in slices["keys"]]
        self.keys = count_distinct_keys(np.concatenate(slice_keys))[0]
        self._rows = [
            np.searchsorted(self.keys, keys).astype(np.int32) for keys in slice_keys
        ]
        self.counts = np.zeros(len(self.keys), np.uint64)
        for indices, packed in zip(self._rows, slices["counts"]):
            self.counts[indices] += _unpack(packed)

    def answers(self, totals: np.ndarray | None = None) -> pa.Table:
        """Build one response per slice from this partition's counts, or from a later level's `totals` if given."""
        totals = self.counts if totals is None else totals
        counts = [_pack(totals[indices]) for indices in self._rows]
        origins = np.full(len(self._rows), self.number, np.int32)
        return pa.table({"target": self._origins, "origin": origins, "counts": counts})


def _pack(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so that zero high bytes take almost no space."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.column_stack(planes).view("<u8").ravel()
