"""Tests for tokenising and packing: exact round trips and sequence counts vs. best-fit decreasing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyard.llm.packing import assemble_sequences, pack_pieces
from tallyard.llm.packing_plan import plan_sequences
from tallyard.llm.reports import packing_report
from tallyard.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, token_pieces
from tallyard.sources.files import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    sample_rows,
)

TEXT_FRAGMENTS = [*" \n\t.,'aZ7é\x1c\u0085    　", "à", "'s", "<|endoftext|>"]


def load(filename):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return (
        CachingEncoder(tokenizer_json),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return load(request.param)


@pytest.fixture(scope="module")
def ids_of():
    return load(DEFAULT_TOKENIZER)[1]


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


def count_best_fit_bins(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    assert list(map(unpack, encoder.encode([t.encode() for t in texts]))) == list(
        map(reference_encode, texts)
    )


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12) | st.integers(1, 4)))
def test_plan_assigns_each_piece_once_within_capacity(histogram):
    assigned_counts = Counter()
    for pieces, sequence_count in plan_sequences(histogram, 40):
        assert (
            sequence_count > 0 and sum(length * count for length, count in pieces) <= 40
        )
        for length, count in pieces:
            assigned_counts[length] += count * sequence_count
    assert assigned_counts == histogram


@pytest.mark.parametrize(
    ("lengths", "capacity"), [([4, 4, 3, 3, 3, 3], 10), ([7, 7, 5, 5, 4, 4, 4, 4], 20)]
)
def test_pair_and_triple_complements_outperform_best_fit(lengths, capacity):
    assert (
        sum(plan.sequences for plan in plan_sequences(Counter(lengths), capacity)) == 2
    )
    assert count_best_fit_bins(lengths, capacity) == 3


def test_realistic_histogram_packs_near_lower_bound():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.5, 1)) % 2048 + 1 for _ in range(3000)]
    sequence_count = sum(
        plan.sequences for plan in plan_sequences(Counter(lengths), 2048)
    )
    assert sequence_count <= min(
        count_best_fit_bins(lengths, 2048), sum(lengths) // 2048 + 2
    )


def test_documents_round_trip_through_assembled_sequences(spark, ids_of, as_if_large):
    rows = [(n, generate_text(n, n)) for n in range(60)] + [
        (60, " a" * 31),
        (61, " a" * 32),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_pieces(token_pieces(make_documents_df(spark, rows), 32), 32)
    sequences = {
        row.sequence_id: unpack(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 32

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*ids_of(text or ""), 0]
        stops = sorted(range(len(token_ids), 0, -32))
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected[doc_id, piece_index, start, tuple(token_ids[start:stop])] += 1
    assert expected == Counter(
        (
            *row[:3],
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    pieces_df = literal_table(
        spark, [(None,), (0,), (11,), (4,), (6,)], "length bigint"
    )
    assignments = {row.length: row[1:] for row in pack_pieces(pieces_df, 10).collect()}
    assert assignments == {
        6: (0, 0),
        4: (0, 6),
        **dict.fromkeys((None, 0, 11), (None, None)),
    }


def test_packing_report_on_sample_data(spark, sample_dir, ids_of):
    token_ids_by_doc = {
        doc_id: [*ids_of(text), 0] for doc_id, text in sample_rows(sample_dir)
    }
    sequences = defaultdict(list)
    for row in packing_report(spark, sample_dir).collect():
        piece = np.array(
            token_ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(piece.tobytes())
        sequences[row.sequence_id].append((row.offset, row.length))
    for assignments in map(sorted, sequences.values()):
        ends = list(accumulate(length for _, length in assignments))
        assert [offset for offset, _ in assignments] == [0, *ends[:-1]] and ends[
            -1
        ] <= 2048
    lengths = [
        length for assignments in sequences.values() for _, length in assignments
    ]
    assert sum(lengths) == sum(map(len, token_ids_by_doc.values()))
    assert len(sequences) <= count_best_fit_bins(lengths, 2048)
