"""Remove repeated word sequences from a corpus using super-k-mer counting.

``fragments`` shuffles consecutive windows that share a minimiser to their bucket as one string.
Each bucket sorts the windows by their words and counts them, so hash collisions cannot cause false
matches.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyard.llm import arrays
from tallyard.llm.fragments import (
    BUCKET_BYTES,
    Symbols,
    find_window_spans,
    fragment_spans,
    split_runs,
    with_spans,
)
from tallyard.llm.frames import (
    nest_columns,
    document_key,
    make_text_udf,
    unnest_columns,
)
from tallyard.llm.words import TokenizedTexts

_RESULT_SCHEMA = """
    n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>,
    kept_text string"""


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every word in a window that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including the first, and windows are matched on the original input. Adds ``n_words``,
    ``n_removed``, the ``removed`` spans as half-open word ranges, and ``kept_text``: the remaining
    words joined by single spaces.

    Null text is treated as empty, and no words are removed from text shorter than a window.
    Duplicate rows count as repeats regardless of id. Existing columns with the output names are
    overwritten. ``bucket_bytes`` controls per-task memory use and does not affect the result. Texts
    are never truncated, and empty input returns no rows.
    """
    nested_df = nest_columns(documents, text_col, *document_key(id_col, text_col))
    scan_bucket = partial(_find_repeated_windows, width=window_words)
    spans_df = find_window_spans(
        nested_df, _read_words, window_words, scan_bucket, bucket_bytes=bucket_bytes
    )
    return unnest_columns(
        with_spans(nested_df, spans_df),
        make_text_udf(_remove_spans, _RESULT_SCHEMA)("text", "edges"),
    )


def _read_words(texts):
    words = TokenizedTexts(texts)
    return Symbols(words.hashes(), words.bounds, words.phrases)


def _find_repeated_windows(fragments, copies, width):
    words = TokenizedTexts(fragments)
    starts = arrays.window_starts(words.bounds, width)
    ranks = _rank_windows(words.ids().astype(np.int64), width)[starts]
    counts = np.bincount(ranks, copies[arrays.segment_ids(words.bounds)[starts]])
    repeat_starts = starts[counts[ranks] > 1]
    return fragment_spans(words.bounds, repeat_starts, repeat_starts + width)


def _rank_windows(ranks, width):
    """Rank windows by prefix doubling, so that only identical windows share a rank."""
    prefix_length = 1
    while prefix_length < width:
        step = min(prefix_length, width - prefix_length)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        prefix_length += step
    return ranks


def _remove_spans(texts, edges):
    words = TokenizedTexts(texts)
    counts = words.counts()
    removed, kept_texts = [], []
    for first_word, count, spans in zip(words.bounds, counts.tolist(), edges):
        runs, kept_slices = split_runs(spans, count)
        offsets = words.offsets[first_word : first_word + count + 1]
        parts = (
            words.data[offsets[part.start] : offsets[part.stop]] for part in kept_slices
        )
        removed.append(runs)
        kept_texts.append(b"".join(parts)[:-1].decode(errors="replace"))
    return {
        "n_words": counts,
        "n_removed": [
            sum(run["end"] - run["start"] for run in runs) for runs in removed
        ],
        "removed": removed,
        "kept_text": kept_texts,
    }
