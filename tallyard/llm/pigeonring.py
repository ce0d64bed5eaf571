"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

A fingerprint's bits are split into a ring of m segments. If two fingerprints differ in at most d
bits, there is a starting segment from which every chain of l consecutive segments contains at most
l * d / m differing bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity
search", 2018). These distance budgets are used in two ways:

- Bucketing: most segments of a chain must match exactly, so they form a bucket key. At distance 3,
  each fingerprint is assigned to 24 buckets, each keyed on 32 of its bits.
- Filtering: within a bucket, a candidate pair must stay within the budget at every step of the
  bucket's chain before its full Hamming distance is checked.

Oversized buckets are never shuffled to a single task. They are split using a new ring over the
bits in which their members still differ, which preserves every link.
"""

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import Lookup
from tallyard.workspace import stage_to_parquet

MAX_BUCKET_SIZE = 2048
FINGERPRINT_BITS = 64

# Bucket key: the ring's bitmask, the chain's first segment, and the shared bits' mask and value.
_BUCKET_COLUMNS = ["ring", "first", "mask", "value"]
_BLOCK_ROWS = 200_000


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(src, dst)`` edges that cluster distinct fingerprints within ``max_distance`` bits.

    Each task emits a spanning forest of its matches rather than every pair, which gives the same
    connected components. ``max_bucket_size`` limits how many fingerprints are compared pairwise
    and does not affect the components.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    # Smaller buckets might have too few differing bits to fill every segment of a new ring.
    max_bucket_size = max(max_bucket_size, 1 << _segment_count(max_distance))

    @F.arrow_udf("array<struct<first: int, mask: bigint>>")
    def chain_keys_udf(rings: pa.Array) -> pa.Array:
        keys_type = pa.list_(pa.struct({"first": pa.int32(), "mask": pa.int64()}))
        return pa.array(
            [chain_keys(ring, max_distance) for ring in rings.to_pylist()], keys_type
        )

    initial_keys = (
        F.struct(
            F.lit(first_segment).alias("first"),
            F.lit(mask).cast("bigint").alias("mask"),
        )
        for first_segment, mask in chain_keys(-1, max_distance)
    )
    entries_df = _assign_buckets(
        fingerprints_df, F.lit(-1).cast("bigint"), F.array(*initial_keys)
    )
    small_bucket_dfs = []
    while True:
        differing_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_sizes_df = entries_df.groupBy(*_BUCKET_COLUMNS).agg(
            F.count("*").alias("n"), differing_bits.alias("bits")
        )
        oversized = stage_to_parquet(
            bucket_sizes_df.filter(F.col("n") > max_bucket_size)
        )
        if oversized.isEmpty():
            break
        oversized = Lookup(
            oversized.withColumn("keys", chain_keys_udf("bits")), _BUCKET_COLUMNS
        )
        small_bucket_dfs.append(oversized.attach(entries_df, "left_anti"))
        entries_df = stage_to_parquet(
            _assign_buckets(
                oversized.attach(entries_df), F.col("bits"), F.col("keys")
            ).distinct()
        )

    return (
        reduce(DataFrame.unionByName, small_bucket_dfs, entries_df)
        .repartition(*_BUCKET_COLUMNS)
        .sortWithinPartitions(*reversed(_BUCKET_COLUMNS))
        .mapInArrow(
            partial(_link_buckets, max_distance=max_distance), "src bigint, dst bigint"
        )
    )


def _assign_buckets(
    fingerprints_df: DataFrame, ring: Column, keys: Column
) -> DataFrame:
    entries_df = fingerprints_df.select(
        "fingerprint", ring.alias("ring"), F.inline(keys)
    )
    return entries_df.withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _segment_count(max_distance):
    return 2 * (max_distance + 1)


def chain_budgets(max_distance: int) -> list[int]:
    """Return the distance budget for each prefix of a chain covering just over half the ring."""
    num_segments = _segment_count(max_distance)
    return [
        length * max_distance // num_segments
        for length in range(1, num_segments // 2 + 2)
    ]


def ring_segments(ring: int, max_distance: int) -> np.ndarray:
    """Split the bits set in ``ring`` evenly into one bitmask per segment."""
    bits = np.left_shift(1, np.arange(FINGERPRINT_BITS))
    parts = np.array_split(bits[bits & ring != 0], _segment_count(max_distance))
    return np.array([np.bitwise_or.reduce(part) for part in parts])


def chain_keys(ring: int, max_distance: int) -> list[tuple[int, int]]:
    """Return ``(first segment, mask of equal bits)`` for each chain and allowed mismatch pattern.

    Bits outside ``ring`` are known to be equal, so every mask includes them.
    """
    segments = ring_segments(ring, max_distance)
    budgets = chain_budgets(max_distance)
    mismatch_patterns = [
        list(mismatches)
        for mismatches in combinations(range(len(budgets)), budgets[-1])
        if all(
            prior_count < budgets[step] for prior_count, step in enumerate(mismatches)
        )
    ]
    chains = (
        np.roll(segments, -first_segment)[: len(budgets)]
        for first_segment in range(len(segments))
    )
    return [
        (
            first_segment,
            int(np.bitwise_or.reduce(np.delete(chain, mismatches))) | ~int(ring),
        )
        for first_segment, chain in enumerate(chains)
        for mismatches in mismatch_patterns
    ]


def _link_buckets(batches, max_distance):
    """Yield edges for a sorted partition, processing it in blocks of complete buckets."""
    buffer = np.empty((len(_BUCKET_COLUMNS) + 1, 0), np.int64)
    for batch in batches:
        batch_entries = np.stack(
            [batch[name].to_numpy() for name in (*_BUCKET_COLUMNS, "fingerprint")]
        )
        buffer = np.hstack([buffer, batch_entries])
        if buffer.shape[1] >= _BLOCK_ROWS:
            last_bucket_start = _bucket_offsets(buffer)[-2]
            yield _build_spanning_forest(buffer[:, :last_bucket_start], max_distance)
            buffer = buffer[:, last_bucket_start:]
    yield _build_spanning_forest(buffer, max_distance)


def _bucket_offsets(entries):
    boundaries = np.flatnonzero((entries[:-1, 1:] != entries[:-1, :-1]).any(axis=0)) + 1
    return np.concatenate([[0], boundaries, [entries.shape[1]]])


def _build_spanning_forest(entries, max_distance):
    nodes, node_indices = np.unique(entries[-1], return_inverse=True)
    parent = np.arange(len(nodes))
    for left, right in _find_close_pairs(entries, max_distance):
        edges = node_indices[np.stack([left, right])]
        while (edges := edges[:, parent[edges[0]] != parent[edges[1]]]).size:
            np.minimum.at(parent, parent[edges].max(axis=0), parent[edges].min(axis=0))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"src": nodes[is_child], "dst": nodes[parent[is_child]]})


def _find_close_pairs(entries, max_distance):
    """Yield indices of same-bucket pairs within ``max_distance``, at row offsets 1, 2, ..."""
    ring, first_segment, _, _, fingerprint = entries
    unique_rings, ring_indices = np.unique(ring, return_inverse=True)
    segments = np.array(
        [ring_segments(bits, max_distance) for bits in unique_rings]
    ).view(np.uint64)
    boundaries = _bucket_offsets(entries)
    bucket_end = np.repeat(boundaries[1:], np.diff(boundaries))
    active, offset = np.arange(len(ring)), 1
    while (active := active[active + offset < bucket_end[active]]).size:
        differing_bits = (fingerprint[active] ^ fingerprint[active + offset]).view(
            np.uint64
        )
        left = active
        chain_distance = np.zeros(len(active), np.uint8)
        for step, budget in enumerate(chain_budgets(max_distance)):
            segment = segments[
                ring_indices[left], (first_segment[left] + step) % segments.shape[1]
            ]
            chain_distance += np.bitwise_count(differing_bits & segment)
            in_budget = chain_distance <= budget
            left = left[in_budget]
            differing_bits = differing_bits[in_budget]
            chain_distance = chain_distance[in_budget]
        left = left[np.bitwise_count(differing_bits) <= max_distance]
        yield left, left + offset
        offset += 1
