"""Tests for byte- and word-level substring deduplication against brute-force window counting."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyard.llm.fragments import Symbols, find_window_spans
from tallyard.llm.frames import nest_columns, document_key
from tallyard.llm.repeats import remove_repeats, repeat_groups
from tallyard.llm.reports import repeated_bytes_report, repeated_words_report
from tallyard.llm.substrings import remove_repeated_windows
from tallyard.llm.suffix_array import EnhancedSuffixArray
from tallyard.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    sample_rows,
    split_words,
)


def reference_remove_repeats(sequences, width):
    """Yield the removed spans and the retained items for each sequence."""
    window_counts = Counter(
        s[i : i + width] for s in sequences for i in range(len(s) - width + 1)
    )
    for sequence in sequences:
        duplicate_mask = bytearray(len(sequence))
        for i in range(len(sequence) - width + 1):
            if window_counts[sequence[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield spans, [
            item
            for item, is_duplicate in zip(sequence, duplicate_mask)
            if not is_duplicate
        ]


def expected_bytes(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, (spans, retained) in zip(
        rows, texts, reference_remove_repeats(texts, width)
    ):
        yield doc_id, len(text), len(text) - len(retained), spans, bytes(retained)


def expected_words(rows, width):
    texts = [tuple(split_words(text)) for _, text in rows]
    for (doc_id, _), words, (spans, retained) in zip(
        rows, texts, reference_remove_repeats(texts, width)
    ):
        yield doc_id, len(words), len(words) - len(retained), spans, " ".join(retained)


def collect_results(df):
    return Counter(
        (doc_id, total, removed, tuple(map(tuple, spans)), retained)
        for doc_id, _, total, removed, spans, retained in df.collect()
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows():
    passage = generate_text(1, 60)
    intra_doc_repeat = generate_text(2, 50)
    return [
        *(
            (
                n,
                f"{generate_text(100 + n, n % 50)} {passage} {generate_text(500 + n, n % 45)}",
            )
            for n in range(150)
        ),
        *(
            (200 + n, apply_random_edits(generate_text(3, 200), n, 2))
            for n in range(20)
        ),
        (300, f"{intra_doc_repeat} {generate_text(4, 9)}\n{intra_doc_repeat}"),
        (301, "é" * 3000),
        (302, "tick tock " * 19),
        (303, generate_text(5, 8) * 9),
        (304, "x" * 200),
        (305, "y" * 201),
        (306, " ".join(["z"] * 36)),
        *[(307, generate_text(6, 70))] * 2,
        (None, generate_text(7, 70)),
        (None, passage.replace(" ", "\t ")),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("bucket_bytes", [1 << 22, 500])
def test_byte_deduplication_matches_brute_force(spark, rows, bucket_bytes):
    result_df = remove_repeats(
        make_documents_df(spark, rows), bucket_bytes=bucket_bytes
    )
    assert collect_results(result_df) == Counter(expected_bytes(rows, 200))


@pytest.mark.parametrize("bucket_bytes", [1 << 22, 500])
def test_word_window_deduplication_matches_brute_force(spark, rows, bucket_bytes):
    result_df = remove_repeated_windows(
        make_documents_df(spark, rows), bucket_bytes=bucket_bytes
    )
    assert collect_results(result_df) == Counter(expected_words(rows, 35))


@pytest.mark.parametrize("width", [1, 13])
def test_deduplicates_random_text_from_two_letter_alphabet(spark, width):
    rng = random.Random(width)
    letters = [rng.choices("ab", k=rng.randrange(60)) for _ in range(120)] + [["c"]]
    byte_rows = list(enumerate(map("".join, letters)))
    word_rows = list(enumerate(map(" ".join, letters)))
    result_df = remove_repeats(
        make_documents_df(spark, byte_rows), width, bucket_bytes=100
    )
    assert collect_results(result_df) == Counter(expected_bytes(byte_rows, width))
    result_df = remove_repeated_windows(
        make_documents_df(spark, word_rows), width, bucket_bytes=100
    )
    assert collect_results(result_df) == Counter(expected_words(word_rows, width))


def test_reports_on_sample_data_without_broadcast_joins(spark, sample_dir, as_if_large):
    rows = sample_rows(sample_dir)
    expected = [
        (*row[:3], len(row[3]), sha256(row[4])) for row in expected_bytes(rows, 200)
    ]
    assert sorted(repeated_bytes_report(spark, sample_dir).collect()) == sorted(
        expected
    )
    expected = [(*row[:3], sha256(row[4].encode())) for row in expected_words(rows, 35)]
    assert sorted(repeated_words_report(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_frequent_passage_does_not_cause_bucket_skew(spark):
    rows = [
        (n, f"{generate_text(n, 30)} {generate_text(-1, 60)} {generate_text(-n, 30)}")
        for n in range(2, 1000)
    ]
    texts_df = nest_columns(
        make_documents_df(spark, rows), "text", *document_key("doc_id", "text")
    )

    def read_symbols(chunk):
        words = TokenizedTexts(chunk)
        return Symbols(words.hashes(), words.bounds, words.phrases)

    def count_fragments(fragments, occurrence_counts):
        return {"fragment": [0], "start": [0], "end": [0], "together": [len(fragments)]}

    spans_df = find_window_spans(
        texts_df,
        read_symbols,
        35,
        count_fragments,
        ["together int"],
        bucket_bytes=10_000,
    )
    assert spans_df.agg(F.max("together")).first()[0] < 500


@given(
    st.lists(
        st.text("ab", min_size=2, max_size=12), min_size=1, max_size=4, unique=True
    )
)
def test_interval_scan_finds_exactly_the_maximal_repeats(strings):
    occurrences = defaultdict(set)
    for text_index, text in enumerate(strings):
        for start in range(len(text)):
            for end in range(start + 2, len(text) + 1):
                occurrences[text[start:end]].add((text_index, start))

    def has_diverse_context(repeat, offset):
        neighbours = [
            f"^{strings[n]}$"[start + 1 + offset] for n, start in occurrences[repeat]
        ]
        return len(neighbours) > 1 and (
            len(set(neighbours)) > 1 or neighbours[0] in "^$"
        )

    index = EnhancedSuffixArray(
        [s.encode() for s in strings], np.ones(len(strings), int), 2
    )
    suffixes = list(
        zip(index.owner.tolist(), (index.starts - index.bounds[index.owner]).tolist())
    )
    actual = [
        (length, sorted(suffixes[first:stop]))
        for length, first, stop in index.maximal_repeats()
    ]
    maximal_repeats = [
        r
        for r in occurrences
        if has_diverse_context(r, -1) and has_diverse_context(r, len(r))
    ]
    assert sorted(actual) == sorted(
        (len(repeat), sorted(occurrences[repeat])) for repeat in maximal_repeats
    )


def test_all_occurrences_of_shared_passage_form_one_group(spark):
    passage = generate_text(1, 500)
    rows = [
        (1, f"A{passage}B"),
        (2, f"CC{passage}D"),
        (3, f"{passage}E{passage}"),
        *EDGE_CASE_ROWS,
    ]
    groups = repeat_groups(make_documents_df(spark, rows)).collect()
    byte_length = len(passage.encode())
    assert {group[:3] for group in groups} == {(groups[0].group_id, byte_length, 4)}
    assert sorted(group[3:] for group in groups) == [
        (1, 1),
        (2, 2),
        (3, 0),
        (3, byte_length + 1),
    ]


def test_groups_include_all_occurrences_and_cover_removed_spans(spark):
    rows = [(n, apply_random_edits(generate_text(3, 300), n, 2)) for n in range(12)]
    texts = [text.encode() for _, text in rows]
    groups = defaultdict(set)
    covered_offsets = defaultdict(set)
    for group_id, length, count, doc_id, start in repeat_groups(
        make_documents_df(spark, rows)
    ).collect():
        groups[group_id, count, texts[doc_id][start : start + length]].add(
            (doc_id, start)
        )
        covered_offsets[doc_id].update(range(start, start + length))
    for (_, count, repeat), occurrences in groups.items():
        assert occurrences == {
            (d, text.find(repeat)) for d, text in enumerate(texts) if repeat in text
        }
        assert len(occurrences) == count
    for doc_id, _, _, spans, _ in expected_bytes(rows, 200):
        assert covered_offsets[doc_id] == {
            offset for span in spans for offset in range(*span)
        }
