"""Test SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyard.llm.pigeonring import (
    chain_budgets,
    chain_keys,
    link_fingerprints,
    ring_segments,
)
from tallyard.llm.reports import near_duplicate_report
from tallyard.llm.simhash import drop_near_duplicates, near_duplicates
from tallyard.sources.files import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    apply_random_edits,
    generate_text,
    sample_rows,
    split_words,
)
from tests.test_graphs import find_connected_components

ALL_BITS = 2**64 - 1


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return set(find_connected_components(fingerprints, edges))


def expected_groups(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    for group in group_by_hamming_distance({value for _, value in doc_fingerprints}, 3):
        members = [
            (doc_id, value) for doc_id, value in doc_fingerprints if value in group
        ]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, value, min_id) for doc_id, value in members)


@pytest.fixture(scope="module")
def rows():
    base = generate_text(0, 400)
    variants = [(n, apply_random_edits(base, n, n % 6)) for n in range(1, 80)]
    ties = [(100, "a b c d"), (101, "A  B\nC D"), (102, "É"), (103, "é"), (None, base)]
    return [*variants, *ties, *EDGE_CASE_ROWS, (104, generate_text(1, 30_000))]


def test_groups_match_brute_force(spark, rows):
    actual = near_duplicates(make_documents_df(spark, rows)).collect()
    assert Counter((a, b & ALL_BITS, c) for a, b, c in actual) == Counter(
        expected_groups(rows)
    )


def test_report_on_sample_data_without_broadcast_joins(spark, sample_dir, as_if_large):
    expected = [
        (a, f"{b:016x}", c) for a, b, c in expected_groups(sample_rows(sample_dir))
    ]
    assert sorted(near_duplicate_report(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    deduplicated = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    expected = {
        (doc_id, value)
        for doc_id, value, min_id in expected_groups(rows)
        if doc_id == min_id
    }
    assert Counter(
        (doc_id, fingerprint(text)) for doc_id, text in deduplicated
    ) == Counter(expected)


@pytest.mark.parametrize("max_distance", range(8))
def test_pairs_at_max_distance_share_key_within_chain_budgets(max_distance):
    rng = random.Random(max_distance)
    segments = [int(mask) & ALL_BITS for mask in ring_segments(-1, max_distance)]
    keys = chain_keys(-1, max_distance)
    budgets = chain_budgets(max_distance)
    for _ in range(500):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        segment_distances = [(diff_bits & segment).bit_count() for segment in segments]
        assert any(
            (
                np.cumsum(np.roll(segment_distances, -start)[: len(budgets)]) <= budgets
            ).all()
            for start, mask in keys
            if not diff_bits & mask
        )


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(1, 16), (3, 256), (4, 2048)])
def test_bucket_splitting_preserves_components_in_dense_cluster(
    spark, max_distance, max_bucket
):
    rng = random.Random(5)
    centre = rng.getrandbits(64) | 1 << 63
    bits = [*range(30), 63]
    fingerprints = {
        centre ^ sum(1 << b for b in rng.sample(bits, rng.randint(1, 7)))
        for _ in range(900)
    }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    df = literal_table(spark, [(value,) for value in signed], "fingerprint bigint")
    edges = link_fingerprints(df, max_distance, max_bucket).collect()
    actual = find_connected_components(
        fingerprints, [(a & ALL_BITS, b & ALL_BITS) for a, b in edges]
    )
    assert set(actual) == group_by_hamming_distance(fingerprints, max_distance)
