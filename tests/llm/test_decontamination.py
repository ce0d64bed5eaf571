"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import decontamination
from tallyard.llm.decontamination import find_contamination
from tallyard.llm.reports import contamination_report
from tallyard.llm.words import ALPHANUMERIC, TokenizedTexts
from tallyard.llm.wu_manber import WindowMatcher
from tallyard.sources.files import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    sample_rows,
)


def normalise_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def find_ngram_matches(text, items, width):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = normalise_words(item_text)
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram[words[start : start + width]].add(item_id)
    words = normalise_words(text)
    return {
        (start, start + size, item_id)
        for size in set(map(len, item_ids_by_ngram))
        for start in range(len(words) - size + 1)
        for item_id in item_ids_by_ngram.get(words[start : start + size], ())
    }


def expected_hits(text, items):
    matches = find_ngram_matches(text, items, 10)
    hit_positions = {pos for start, end, _ in matches for pos in range(start, end)}
    return hit_positions, sorted(
        {str(item_id) for *_, item_id in matches if item_id is not None}
    )


# The last two words differ only beyond the eight bytes that are hashed.
WORDS = st.sampled_from(["a", "b", "longwordx", "longwordy"])
PHRASES = st.lists(WORDS, max_size=300).map(" ".join)


# Disable the deadline because the first example also triggers Arrow's lazy imports.
@settings(deadline=None)
@given(PHRASES, st.lists(PHRASES, max_size=3), st.integers(1, 7))
def test_matcher_finds_all_occurrences_without_false_positives(text, items, width):
    matcher = WindowMatcher([item.encode() for item in items], width)
    texts = [text, "", *items]
    matches = list(
        matcher.search(TokenizedTexts([doc.encode() for doc in texts], ALPHANUMERIC))
    )
    for doc_index, doc in enumerate(texts):
        expected = defaultdict(lambda: (set(), set()))
        for start, end, item in find_ngram_matches(doc, list(enumerate(items)), width):
            expected[end - start][0].add(start)
            expected[end - start][1].add(item)
        actual = {
            m.length: [list(m.starts), list(m.items)]
            for m in matches
            if m.text == doc_index
        }
        assert actual == {
            length: list(map(sorted, sets)) for length, sets in expected.items()
        }


def test_instruction_shared_by_all_items_is_indexed_once():
    instruction = generate_text(1, 10)
    items = [f"{instruction} question{i}".encode() for i in range(500)]
    matcher = WindowMatcher(items, 10)
    assert sum(len(table.starts) for table in matcher.tables) == 1 + len(items)
    (match,) = matcher.search(
        TokenizedTexts([f"{instruction} or {instruction}".encode()], ALPHANUMERIC)
    )
    assert (list(match.starts), list(match.items)) == ([0, 11], list(range(len(items))))


@pytest.mark.parametrize("share_bytes", [1 << 20, 200])
def test_hits_match_brute_force(spark, share_bytes):
    long_text = generate_text(1, 30)
    items = [
        (10, long_text),
        (9, long_text),
        (9, long_text),
        (2, "Short, item!"),
        (3, "solo"),
        (4, "?!"),
    ]
    items += [(5, None), (None, "nameless question here")]
    words = long_text.split()
    rows = [
        (1, f"{generate_text(2, 300)} {long_text} {generate_text(3, 300)} SHORT-item"),
        (2, "; ".join(words[5:15])),
        (3, " ".join(words[5:14])),
        (4, " ".join(words[14:20])),
        (5, "nameless question here, soloist"),
        (5, "Solo solo"),
        (None, "solo"),
        *EDGE_CASE_ROWS,
    ]
    benchmark = literal_table(spark, items, "item_id bigint, text string")
    result = find_contamination(
        make_documents_df(spark, rows, 1), benchmark, share_bytes=share_bytes
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    for row in result:
        hit_positions, item_ids = expected_hits(row.text, items)
        assert {pos for span in row.hits for pos in range(*span)} == hit_positions
        assert row.n_words == len(normalise_words(row.text))
        assert (row.n_hit, row.item_ids, row.contaminated) == (
            len(hit_positions),
            item_ids,
            bool(hit_positions),
        )


def find_contamination_in_three_shards(spark):
    items = [(n, f"question number {n}") for n in range(12)]
    benchmark = literal_table(spark, items, "item_id bigint, text string")
    return find_contamination(
        make_documents_df(spark, items), benchmark, share_bytes=100
    )


def test_does_not_collect_items_or_matchers_to_driver(spark, monkeypatch):
    df_class = type(spark.range(0))
    collected_columns = []
    collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: collected_columns.extend(df.columns) or collect(df),
    )
    result = find_contamination_in_three_shards(spark)
    assert not {"text", "item_id", "index"} & set(collected_columns)
    assert {row.doc_id: row.item_ids for row in result.collect()} == {
        n: [str(n)] for n in range(12)
    }


def test_loads_matchers_via_spark_when_arrow_cannot_read_filesystem(spark, monkeypatch):
    assert not decontamination._arrow_reads("unknown://store/matchers.parquet")
    monkeypatch.setattr(decontamination, "_arrow_reads", lambda file: False)
    result = find_contamination_in_three_shards(spark).collect()
    assert {row.doc_id: row.item_ids for row in result} == {
        n: [str(n)] for n in range(12)
    }


def test_empty_benchmark_flags_no_documents(spark):
    benchmark = literal_table(spark, [], "item_id bigint, text string")
    result = find_contamination(
        make_documents_df(spark, EDGE_CASE_ROWS), benchmark
    ).collect()
    assert [row.contaminated for row in result] == [False] * len(EDGE_CASE_ROWS)


def test_contamination_report_on_sample_data(spark, sample_dir):
    items = sample_rows(sample_dir, "benchmark", ["item_id", "text"])
    expected = []
    for doc_id, text in sample_rows(sample_dir):
        hit_positions, ids = expected_hits(text, items)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(normalise_words(text)),
                len(hit_positions),
                len(ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(contamination_report(spark, sample_dir).collect()) == sorted(expected)
