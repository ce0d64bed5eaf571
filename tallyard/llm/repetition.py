"""Quality filters for short and repetitive documents.

Word n-grams are compared by rolling hash. A document's n-gram coverage is the fraction of its word
characters inside an n-gram that occurs at least twice in that document. No shuffle is required.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyard.llm import arrays
from tallyard.llm.frames import nest_columns, make_text_udf, unnest_columns
from tallyard.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, dup_line_coverage double"""


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for the repetition filter. A value equal to a threshold passes.

    N-gram coverage includes first occurrences, and short n-grams recur in any long text, so the
    thresholds start high and decrease with n.
    """

    min_words: int = 50
    repeat_words_percent: int = 50
    line_coverage: float = 0.2
    ngram_coverage: tuple[tuple[int, float], ...] = (
        (2, 0.8),
        (3, 0.5),
        (5, 0.4),
        (10, 0.3),
    )


def measure_repetition(
    documents: DataFrame,
    limits: RepetitionThresholds = RepetitionThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each document.

    Words are split on ASCII whitespace and compared without normalisation.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line. ``dup_line_coverage`` is the
      fraction of word characters in those lines.
    - ``n_repeat_words``: words inside a 3-gram that occurs at least twice.
    - ``dup_<n>gram_coverage`` for each n-gram size in ``limits``.
    - ``base_failed``: too few words, or too many repeated words.
    - ``kept``: not ``base_failed``, and every coverage is within its threshold.

    Null or blank text scores zero on all metrics, so it fails the minimum word count. Rows are
    evaluated independently, including duplicates. Existing columns with the output names are
    overwritten. Texts are never truncated, and empty input returns no rows.
    """
    return unnest_columns(
        nest_columns(documents, text_col), _build_metrics_column(limits)
    )


def drop_repetitive(
    documents: DataFrame,
    limits: RepetitionThresholds = RepetitionThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``measure_repetition`` flags as ``kept``, with their original columns."""
    return (
        nest_columns(documents, text_col)
        .filter(_build_metrics_column(limits)["kept"])
        .select("row.*")
    )


def _build_metrics_column(limits):
    coverage_fields = "".join(
        f", dup_{n}gram_coverage double" for n, _ in limits.ngram_coverage
    )
    return make_text_udf(
        partial(_compute_metrics, limits=limits), _METRICS_SCHEMA + coverage_fields
    )("text")


def _compute_metrics(texts, limits):
    words = TokenizedTexts(texts)
    n_words = words.counts()
    word_lengths = words.code_points()
    word_chars = arrays.segment_sums(word_lengths, words.bounds)
    denominator = np.maximum(word_chars, 1)
    repeated = _find_repeated_words(
        words, {REPEAT_NGRAM_SIZE, *dict(limits.ngram_coverage)}
    )
    n_repeat_words = np.diff(np.searchsorted(repeated[REPEAT_NGRAM_SIZE], words.bounds))
    n_dup_lines, dup_line_chars = np.reshape(
        [_count_duplicate_lines(text) for text in texts], (-1, 2)
    ).T

    base_failed = n_words < limits.min_words
    base_failed |= 100 * n_repeat_words > limits.repeat_words_percent * n_words
    keep_mask = ~base_failed & (dup_line_chars / denominator <= limits.line_coverage)
    coverages = {}
    for n, threshold in limits.ngram_coverage:
        covered_chars = arrays.segment_sums(
            word_lengths[repeated[n]], np.searchsorted(repeated[n], words.bounds)
        )
        coverages[f"dup_{n}gram_coverage"] = covered_chars / denominator
        keep_mask &= covered_chars / denominator <= threshold
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": keep_mask,
        "dup_line_coverage": dup_line_chars / denominator,
        **coverages,
    }


def _find_repeated_words(words, ngram_sizes):
    """Map each n-gram size to the indices of words in an n-gram repeated within its document."""
    word_hashes = words.hashes_by_text()
    text_ends = np.repeat(words.bounds[1:], words.counts())
    starts, repeated = np.arange(len(words)), {}
    for n in sorted(ngram_sizes):
        # Every prefix of a repeated n-gram is also repeated, so the candidate set only shrinks.
        starts = starts[starts + n <= text_ends[starts]]
        ngram_hashes = arrays.rolling_hashes(word_hashes, n)[starts]
        _, inverse, counts = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        starts = starts[counts[inverse] > 1]
        span_starts, span_ends = arrays.merge_spans(starts, starts + n)
        repeated[n] = arrays.concat_ranges(span_starts, span_ends - span_starts)
    return repeated


def _count_duplicate_lines(text):
    """Count non-blank lines that duplicate an earlier line, and the code points in their words."""
    n_lines = n_chars = 0
    for line, count in Counter(text.split(b"\n")).items():
        if count > 1 and (word_bytes := b"".join(line.split())):
            n_lines += count - 1
            n_chars += (count - 1) * len(word_bytes.decode(errors="replace"))
    return n_lines, n_chars
