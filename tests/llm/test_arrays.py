"""Tests for the NumPy helpers against pure-Python reference implementations."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyard.llm import arrays
from tallyard.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.corpus import ascii_lower, split_words

TEXTS = st.lists(st.text(" \t\n\x0baB1,é \U0001f600\x00", max_size=12), max_size=5)


def to_word_lists(tokens):
    indices = np.arange(len(tokens))
    words = [word.decode() for word in tokens.phrases(indices, indices + 1)]
    return [words[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])]


@given(TEXTS)
def test_tokenizer_splits_on_ascii_whitespace(texts):
    tokens = TokenizedTexts([text.encode() for text in texts])
    assert to_word_lists(tokens) == [split_words(text) for text in texts]
    assert tokens.code_points().tolist() == [
        len(w) for text in texts for w in split_words(text)
    ]


@given(TEXTS)
def test_alphanumeric_tokenizer_lowercases_only_ascii(texts):
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t)) for t in texts
    ]
    assert (
        to_word_lists(TokenizedTexts([text.encode() for text in texts], ALPHANUMERIC))
        == expected
    )


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 13))
def test_rolling_hashes_and_minima(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = arrays.rolling_hashes(np.array(values, np.uint8), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert arrays.rolling_minima(np.array(values), width).tolist() == list(
        map(min, windows)
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = arrays.merge_spans(starts, starts + sizes)
    assert arrays.concat_ranges(
        merged_starts, merged_ends - merged_starts
    ).tolist() == sorted(set(arrays.concat_ranges(starts, sizes)))
    assert (merged_starts[1:] > merged_ends[:-1]).all()
