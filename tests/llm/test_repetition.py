"""Test repetition metrics against brute-force n-gram counts."""

import re
from collections import Counter

import pytest

from tallyard.llm.repetition import RepetitionThresholds, measure_repetition
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    sample_rows,
    split_words,
)


def find_repeated_positions(words, n):
    ngrams = list(zip(*(words[i:] for i in range(n))))
    counts = Counter(ngrams)
    return {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(n)
    }


def test_metrics_match_brute_force(spark, sample_dir):
    rows = [
        *sample_rows(sample_dir),
        *EDGE_CASE_ROWS,
        (1, "a a a a"),
        (2, "é x\n\n \n \né x\r\né x"),
    ]
    rows.append((3, generate_text(1, 200_000)))
    results = measure_repetition(make_documents_df(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    for row in results:
        words = split_words(row.text)
        line_counts = Counter(
            line for line in (row.text or "").split("\n") if split_words(line)
        )
        total_chars = sum(map(len, words))
        assert (row.n_words, row.word_chars) == (len(words), total_chars)
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", row.text or ""))
        assert row.n_dup_lines == line_counts.total() - len(line_counts)
        assert row.n_repeat_words == len(find_repeated_positions(words, 3))
        assert row.base_failed == (
            len(words) < 50 or 2 * row.n_repeat_words > len(words)
        )
        assert not (row.base_failed and row.kept)
        dup_line_chars = sum(
            (n - 1) * len("".join(split_words(line))) for line, n in line_counts.items()
        )
        assert row.dup_line_coverage == pytest.approx(
            dup_line_chars / max(total_chars, 1)
        )
        for n in (2, 3, 5, 10):
            dup_ngram_chars = sum(
                len(words[i]) for i in find_repeated_positions(words, n)
            )
            assert row[f"dup_{n}gram_coverage"] == pytest.approx(
                dup_ngram_chars / max(total_chars, 1)
            )


def test_coverage_thresholds_reject_documents_that_pass_base_rules(spark):
    passage = generate_text(1, 40)
    rows = [
        (1, generate_text(2, 50)),
        (2, generate_text(2, 49)),
        (3, f"{passage} {generate_text(3, 120)} {passage}"),
        (
            4,
            "\n".join(
                f"{generate_text(n, 6)}\nsubscribe-to-our-newsletter" for n in range(12)
            ),
        ),
    ]
    flags_by_id = {
        r.doc_id: r[-7:-5]
        for r in measure_repetition(make_documents_df(spark, rows)).collect()
    }
    assert flags_by_id == {
        1: (False, True),
        2: (True, False),
        3: (False, False),
        4: (False, False),
    }

    lenient = RepetitionThresholds(
        min_words=10, line_coverage=1, ngram_coverage=((7, 0.9),)
    )
    assert all(
        row.kept
        for row in measure_repetition(make_documents_df(spark, rows), lenient).collect()
    )
