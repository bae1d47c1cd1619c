"""HyperMinHash sketches (Yu and Weber, 2017) of sets of 64-bit hashes, stored as one row of 16-bit registers per set.

A hash's leading bits select a bucket. The bucket's register encodes the minimum of the remaining bits like a
floating-point number: the leading zero count plus one, then the ten bits after the first set bit. 0 means empty.
"""

from __future__ import annotations

import numpy as np

from pumpjack.llm.buffers import offsets_to_row_indices
from pumpjack.llm.words import mix64, salt_hashes

BUCKET_BITS, MANTISSA_BITS = 8, 10
NUM_BUCKETS = 1 << BUCKET_BITS
# The number of remaining hash bits that a double can represent exactly.
VALUE_BITS = 53
# For each bucket, the fixed pseudorandom order in which other buckets are probed for a register when it is empty.
DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64)).reshape(NUM_BUCKETS, -1),
    axis=0,
).astype(np.uint8)


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for each row of hashes."""
    register_indices = offsets_to_row_indices(offsets) * NUM_BUCKETS + (
        hashes >> 64 - BUCKET_BITS
    ).astype(np.intp)
    min_values = np.ones((len(offsets) - 1) * NUM_BUCKETS)
    np.minimum.at(
        min_values,
        register_indices,
        np.maximum(hashes << BUCKET_BITS >> 64 - VALUE_BITS, 1) / 2.0**VALUE_BITS,
    )
    fraction, exponent = np.frexp(min_values)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    return ((1 - exponent).astype(np.uint16) << MANTISSA_BITS | mantissa).reshape(
        -1, NUM_BUCKETS
    )


def choose_band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the most registers per LSH band that keep the false negative rate at `similarity` within `max_miss_rate`."""
    widths = [
        width
        for width in range(1, NUM_BUCKETS + 1)
        if (1 - similarity**width) ** (NUM_BUCKETS // width) <= max_miss_rate
    ]
    return max(widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one LSH key per band for each sketch. The sketched sets must be non-empty.

    Sketches are densified first (Shrivastava, 2017); otherwise all short texts would collide on their empty bands.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in DENSIFICATION_ORDER:
        if not len(rows):
            break
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]

    n_bands = NUM_BUCKETS // width
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for column in range(width):
        keys = salt_hashes(keys, densified[:, column : n_bands * width : width])
    return keys.view(np.int64)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of registers that collide through quantization for disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed. Each leading zero count covers half of the
    remaining range, with its own quantization step; the sum is the probability that both minima fall in the same step.
    """
    left_rate = np.divide(left_sizes, NUM_BUCKETS)[..., None]
    right_rate = np.divide(right_sizes, NUM_BUCKETS)[..., None]
    lower_bounds = 0.5 ** np.arange(1, 33)
    survival = np.exp(-(left_rate + right_rate) * lower_bounds)
    probabilities = (
        lower_bounds
        / 2**MANTISSA_BITS
        * left_rate
        * right_rate
        / (left_rate + right_rate)
        * (survival - survival**2)
    )
    return NUM_BUCKETS * probabilities.sum(axis=-1)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the occupied bucket count for each pair of non-empty sets."""
    n_occupied = np.count_nonzero(left | right, axis=-1)
    n_matching = n_occupied - np.count_nonzero(left != right, axis=-1)
    return (
        np.maximum(n_matching - expected_collisions(left_sizes, right_sizes), 0)
        / n_occupied,
        n_occupied,
    )


def may_reach_similarity(
    similarity: float,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs to verify: those whose estimate is at most six standard errors below `similarity`."""
    estimate, n_occupied = estimate_jaccard(left, right, left_sizes, right_sizes)
    return (
        estimate
        >= similarity
        - 6 * np.sqrt(similarity * (1 - similarity) / n_occupied)
        - 1 / n_occupied
    )
