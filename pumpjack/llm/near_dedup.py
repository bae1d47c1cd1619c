"""Near-duplicate detection using HyperMinHash LSH banding, with exact verification on full shingle sets.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further work.
2. Nodes that share a band of registers go into the same LSH bucket. Each member is compared with the bucket's
   center, first by sketch estimate and then exactly. This connects most groups in linear time.
3. Buckets that still contain multiple components are searched exhaustively in tiles of bounded size. Tiles are
   first screened using only sketches, which prunes most pairs, and full sets are loaded only for members that still
   have a candidate. Pairs within a component are skipped and only edges that merge two components are emitted, so
   bucket sizes are not capped and candidate pairs are never materialized. Screening time is proportional to the
   bucket size times the number of members outside its main component.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    size,
    struct,
)

from pumpjack.llm.buffers import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    text_bytes,
)
from pumpjack.llm.frames import broadcast_if_small, map_texts, row_key, sanitize_text
from pumpjack.llm.hyperminhash import (
    NUM_BUCKETS,
    band_keys,
    choose_band_width,
    may_reach_similarity,
    compute_registers,
)
from pumpjack.llm.words import Words, fold_case
from pumpjack.operators.graphs import connected_components
from pumpjack.operators.joins import drop_matching, keep_matching, lookup
from pumpjack.storage.scratch import Scratch

# Memory footprint of one sketch, measured in shingles.
SKETCH_SHINGLES = NUM_BUCKETS // 2
# Each shingle flips one bit, so the Hamming distance is a lower bound on the size of two sets' symmetric difference.
PARITY_BITS = 16 * NUM_BUCKETS
TILE_KEY = ["bucket", "lower", "upper"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Documents match if their word shingle sets have a Jaccard similarity of at least `percent`.

    Text is split into words on ASCII whitespace, with A-Z lowercased, and shingles are identified by a 64-bit
    hash. The bands are sized for a false negative rate of about `max_miss` for pairs exactly at the threshold.
    `tile_shingles` bounds memory per task and does not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    max_miss: float = 1e-5
    tile_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError("percent must lie in (0, 100], and a shingle needs a word")

    def bands(self, registers: np.ndarray) -> np.ndarray:
        """Return the LSH band keys of the given sketches."""
        return band_keys(
            registers, choose_band_width(self.percent / 100, self.max_miss)
        )


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the lowest id in the connected component) and kept for each document.

    Text shorter than one shingle forms a single shingle. Text that is null or has no words has no shingles and
    matches nothing. Long texts are not truncated, and the similarity threshold is inclusive.
    Duplicate rows get the same result. A row with a null id can connect other documents, but never supplies the
    component_id and is not kept. Other columns are ignored. Empty input returns no rows.
    """
    assignments = _assign_components(docs, likeness)
    component_ids = assignments.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    is_kept = coalesce(col("doc_id") == col("component_id"), lit(False))
    return lookup(assignments, component_ids, "component").select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, choosing the lowest id (nulls last)."""
    assignments = _assign_components(docs, likeness)
    representative_key = min_by(
        "row_key", struct(col("doc_id").isNull(), "doc_id", "row_key")
    )
    representatives = assignments.groupBy("component").agg(
        representative_key.alias("keeper")
    )
    key_counts = lookup(
        assignments.groupBy("row_key", "component").count(),
        representatives,
        "component",
    )
    duplicate_keys = key_counts.where("row_key != keeper or count > 1").selectExpr(
        "row_key", "row_key = keeper as stays_once"
    )
    duplicate_keys = Scratch(docs.sparkSession).keep(duplicate_keys)

    rows = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    deduped = drop_matching(rows, broadcast_if_small(duplicate_keys), "row_key")
    if not (keep_once_keys := duplicate_keys.where("stays_once")).isEmpty():
        deduped = deduped.unionByName(
            keep_matching(
                rows, broadcast_if_small(keep_once_keys), "row_key"
            ).dropDuplicates(["row_key"])
        )
    return deduped.select("row.*")


def _assign_components(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return a materialized table with the doc_id, row_key, n_shingles and component of every row."""
    texts = docs.select("doc_id", row_key().alias("row_key"), sanitize_text())
    with Scratch(docs.sparkSession) as scratch:
        sketch_schema = "n_shingles long, digest binary, registers binary"
        sketches = scratch.keep(
            map_texts(
                texts, lambda: partial(_compute_sketches, likeness), sketch_schema
            )
        )
        by_digest = sketches.where("n_shingles > 0").groupBy("digest")
        sketch_aggs = [
            any_value(name).alias(name) for name in ("n_shingles", "registers")
        ]
        nodes = scratch.keep(
            by_digest.agg(F.min("row_key").alias("node"), *sketch_aggs)
        )

        members = scratch.keep(_bucket_members(nodes, likeness, scratch))
        shingle_sets = scratch.keep(
            _build_candidate_shingle_sets(
                texts, scratch.keep(members.select("node").distinct()), likeness
            )
        )
        center_merges = connected_components(
            _link_to_centers(members, shingle_sets, likeness), scratch
        )
        non_centers = scratch.keep(
            _apply_component_merges(
                members.where("node != centre").withColumn("component", col("node")),
                center_merges,
            )
        )
        cross_merges = connected_components(
            _link_across_components(non_centers, shingle_sets, likeness, scratch),
            scratch,
        )

        digest_components = _apply_component_merges(
            _apply_component_merges(
                nodes.selectExpr("digest", "node as component"), center_merges
            ),
            cross_merges,
        )
        assignments = lookup(sketches, digest_components, "digest").withColumn(
            "component", coalesce("component", "row_key")
        )
        return Scratch(docs.sparkSession).keep(
            assignments.select("doc_id", "row_key", "n_shingles", "component")
        )


def _apply_component_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup(rows, merges, {"component": "node"}, {"merged": "component"})
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _bucket_members(
    nodes: DataFrame, likeness: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the members of non-singleton LSH buckets. `centre` is the member with the largest total bucket size."""

    @arrow_udf("array<long>")
    def compute_band_keys(registers: pa.Array) -> pa.Array:
        keys = likeness.bands(_unpack_registers(registers))
        return list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    banded = nodes.select(
        "node",
        "n_shingles",
        posexplode_outer(compute_band_keys("registers")).alias("band", "bucket"),
    )
    shared_buckets = banded.groupBy("bucket").count().where("count > 1")
    members = scratch.keep(lookup(banded, shared_buckets, "bucket", required=True))
    scored_members = lookup(
        members, members.groupBy("node").agg(F.sum("count").alias("company")), "node"
    )
    centers = scored_members.groupBy("bucket").agg(
        max_by("node", struct("company", "node")).alias("centre")
    )
    return lookup(members.drop("count"), centers, "bucket")


def _build_candidate_shingle_sets(
    texts: DataFrame, candidate_nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for candidate nodes only. The sets are larger than the texts, so they are not stored up front."""

    def shingle_batch(batch: pa.Array) -> list:
        hashes, offsets = _compute_shingle_sets(likeness, batch)
        sketches = compute_registers(hashes, offsets), _compute_parity_bits(
            hashes, offsets
        )
        return [
            np.diff(offsets),
            *map(_pack_registers, sketches),
            list_array(hashes.view(np.int64), offsets),
        ]

    candidate_texts = keep_matching(
        texts.selectExpr("row_key as node", "text"),
        broadcast_if_small(candidate_nodes),
        "node",
    )
    shingle_sets = map_texts(
        candidate_texts,
        lambda: shingle_batch,
        "size long, registers binary, parities binary, shingles array<long>",
    )
    return shingle_sets.dropDuplicates(["node"])


def _link_to_centers(
    members: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def may_match(
        a_registers: pa.Array,
        b_registers: pa.Array,
        a_sizes: pa.Array,
        b_sizes: pa.Array,
    ) -> pa.Array:
        sizes = a_sizes.to_numpy(), b_sizes.to_numpy()
        return pa.array(
            may_reach_similarity(
                likeness.percent / 100,
                _unpack_registers(a_registers),
                _unpack_registers(b_registers),
                *sizes,
            )
        )

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = lookup(
                pairs,
                shingle_sets,
                {side: "node"},
                {f"{side}_{name}": name for name in columns},
                required=True,
            )
        return pairs

    candidate_pairs = (
        members.where("node != centre")
        .selectExpr("node as a", "centre as b")
        .distinct()
    )
    with_sketches = join_both_sides(candidate_pairs, "size", "registers")
    screened_pairs = with_sketches.where(
        may_match("a_registers", "b_registers", "a_size", "b_size")
    )
    with_overlap = join_both_sides(screened_pairs, "shingles").withColumn(
        "common", size(array_intersect("a_shingles", "b_shingles"))
    )
    meets_threshold = (100 + likeness.percent) * col("common").cast(
        "long"
    ) >= likeness.percent * expr("a_size + b_size")
    return with_overlap.where(meets_threshold).select("a", "b")


def _link_across_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    likeness: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Find cross-component edges by hashing each bucket into blocks and pairing non-main blocks with all later ones.

    The main component's blocks are ordered last, so they are never paired with each other.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum(col("n_shingles") + SKETCH_SHINGLES).alias("weight")
    )
    bucket_layouts = component_weights.groupBy("bucket").agg(
        max_by("component", struct("weight", "component")).alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / likeness.tile_shingles).alias(
            "n_outer"
        ),
        ceil(F.max("weight") / likeness.tile_shingles).alias("n_main"),
    )
    block_assignments = lookup(
        members, bucket_layouts.where("n_outer > 0"), "bucket", required=True
    ).selectExpr(
        "*",
        "if(component = main, n_outer + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_outer)) as block",
        "explode(sequence(0, if(component = main, n_outer, n_outer + n_main) - 1)) as partner",
    )
    tiles = block_assignments.where("block != partner").selectExpr(
        "bucket",
        "least(block, partner) as lower",
        "greatest(block, partner) as upper",
        "band",
        "node",
        "component",
        "block < partner as probes",
        "partner = n_outer as probes_own_block",
    )
    with_sketches = lookup(
        tiles, shingle_sets, "node", ["size", "registers", "parities"], required=True
    )
    candidates = scratch.keep(
        with_sketches.groupBy(*TILE_KEY).applyInArrow(
            lambda tile: _screen_tile_members(likeness, tile), with_sketches.schema
        )
    )
    candidate_sets = keep_matching(
        shingle_sets, broadcast_if_small(candidates.select("node")), "node"
    )
    with_shingles = lookup(
        candidates, candidate_sets, "node", ["shingles"], required=True
    )
    return with_shingles.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: _search_tile(likeness, tile), "a long, b long"
    )


def _sort_probes_first(tile: pa.Table) -> pa.RecordBatch:
    return (
        tile.sort_by([("probes", "descending"), ("node", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )


def _make_candidate_filter(
    likeness: SimilarityConfig, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a function that finds a probe's candidates among eligible members, checking each pair only in its first shared band."""
    sizes = tile["size"].to_numpy()
    registers = _unpack_registers(tile["registers"])
    parities = _unpack_registers(tile["parities"]).view(np.uint64)
    earlier_bands = likeness.bands(registers)[:, : tile["band"][0].as_py()]
    n_probes = tile["probes"].true_count
    probes_own_block = tile["probes_own_block"][0].as_py()

    def find_candidates(probe: int, is_eligible: np.ndarray) -> np.ndarray:
        candidates = np.arange(probe + 1 if probes_own_block else n_probes, len(sizes))
        candidates = candidates[is_eligible[candidates]]
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[probe]).all(axis=1)
        ]
        hamming_distance = np.bitwise_count(parities[candidates] ^ parities[probe]).sum(
            axis=1, dtype=np.int64
        )
        min_difference = np.maximum(
            hamming_distance, abs(sizes[candidates] - sizes[probe])
        )
        total_size = sizes[candidates] + sizes[probe]
        candidates = candidates[
            100 * (total_size - min_difference)
            >= likeness.percent * (total_size + min_difference)
        ]
        if not len(candidates):
            return candidates
        threshold = likeness.percent / 100
        return candidates[
            may_reach_similarity(
                threshold,
                registers[probe],
                registers[candidates],
                sizes[probe],
                sizes[candidates],
            )
        ]

    return find_candidates


def _screen_tile_members(likeness: SimilarityConfig, members: pa.Table) -> pa.Table:
    """Return the members of a tile that have a candidate match in another component."""
    tile = _sort_probes_first(members)
    find_candidates = _make_candidate_filter(likeness, tile)
    components = tile["component"].to_numpy()
    has_candidate = np.zeros(len(tile), bool)
    for probe in range(tile["probes"].true_count):
        if len(candidates := find_candidates(probe, components != components[probe])):
            has_candidate[probe] = has_candidate[candidates] = True
    return pa.table(tile.filter(has_candidate))


def _search_tile(likeness: SimilarityConfig, members: pa.Table) -> pa.Table:
    """Return the edges that merge components within a tile, verified by exact Jaccard similarity."""
    tile = _sort_probes_first(members)
    find_candidates = _make_candidate_filter(likeness, tile)
    sizes = tile["size"].to_numpy()
    encoded = tile["shingles"].flatten().dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    last_probe_by_shingle = np.full(len(encoded.dictionary), -1, np.int32)
    components = tile["component"].to_numpy().copy()
    edges = []

    for probe in range(tile["probes"].true_count):
        candidates = find_candidates(probe, components != components[probe])
        last_probe_by_shingle[shingle_ids[offsets[probe] : offsets[probe + 1]]] = probe
        is_shared = (
            last_probe_by_shingle.take(
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            )
            == probe
        )
        intersection_sizes = row_sums(is_shared, lengths_to_offsets(sizes[candidates]))
        matches = candidates[
            100 * intersection_sizes
            >= likeness.percent
            * (sizes[probe] + sizes[candidates] - intersection_sizes)
        ]
        for component in set(components[matches].tolist()):
            edges.append((components[probe], component))
            components[components == component] = components[probe]
    return pa.table(list(np.int64(edges).reshape(-1, 2).T), names=["a", "b"])


def _compute_parity_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a bitmap of PARITY_BITS bits for each shingle set, packed into one 16-bit word per register."""
    word_indices, bit_indices = np.divmod((hashes % PARITY_BITS).astype(np.uint16), 16)
    parities = np.zeros((len(offsets) - 1) * NUM_BUCKETS, np.uint16)
    np.bitwise_xor.at(
        parities,
        offsets_to_row_indices(offsets) * NUM_BUCKETS + word_indices,
        1 << bit_indices,
    )
    return parities.reshape(-1, NUM_BUCKETS)


def _compute_shingle_sets(
    likeness: SimilarityConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, along with the row offsets."""
    data, offsets = text_bytes(texts)
    words = Words(fold_case(data), offsets)
    shingle_counts = np.maximum(
        words.counts - likeness.shingle_words + 1, words.counts > 0
    )
    hashes = words.ngrams(likeness.shingle_words)[-1][
        concat_ranges(words.offsets[1:] - shingle_counts, shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(
        row_sums(is_first_occurrence, offsets)
    )


def _compute_sketches(likeness: SimilarityConfig, texts: pa.Array) -> list:
    hashes, offsets = _compute_shingle_sets(likeness, texts)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return [
        np.diff(offsets),
        digests,
        _pack_registers(compute_registers(hashes, offsets)),
    ]


def _pack_registers(registers: np.ndarray) -> pa.Array:
    return binary_array(
        registers.astype("<u2").ravel().view(np.uint8),
        np.arange(len(registers) + 1) * 2 * NUM_BUCKETS,
    )


def _unpack_registers(packed: pa.Array) -> np.ndarray:
    return text_bytes(packed)[0].view("<u2").reshape(-1, NUM_BUCKETS)
