"""Find and remove repeated byte strings in a corpus using sharded suffix arrays.

A suffix array of the whole corpus is too large for one task. Suffixes that share ``min_length``
bytes have the same minimiser, so ``fragments`` shuffles each branch of the LCP interval tree to
one bucket, along with its surrounding bytes. Each bucket builds and scans its own
``EnhancedSuffixArray``.

A fragment is shorter than twice ``min_length``. A longer repeat is therefore found as overlapping
sections, each maximal within its fragments and listed with all its occurrences.
"""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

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
    KEY_COLUMNS,
    nest_columns,
    document_key,
    make_text_udf,
    unnest_columns,
)
from tallyard.llm.suffix_array import EnhancedSuffixArray
from tallyard.llm.words import slices
from tallyard.workspace import stage_to_parquet

_RESULT_SCHEMA = """
    n_bytes bigint, n_removed bigint, removed array<struct<start: int, end: int>>,
    kept_bytes binary"""


def remove_repeats(
    documents: DataFrame,
    min_length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every occurrence of each repeated substring of at least ``min_length`` UTF-8 bytes.

    Occurrences may overlap or be in the same document, but never cross document boundaries. Adds
    ``n_bytes``, ``n_removed``, the ``removed`` spans as half-open byte ranges, and ``kept_bytes``,
    which is binary because a span may end inside a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Duplicate rows
    count as repeats regardless of id. Existing columns with the output names are overwritten.
    ``bucket_bytes`` controls per-task memory use and does not affect the result. Texts are never
    truncated, and empty input returns no rows.
    """
    nested_df = nest_columns(documents, text_col, *document_key(id_col, text_col))
    scan_bucket = partial(_find_covered_spans, min_length=min_length)
    spans_df = find_window_spans(
        nested_df, _read_bytes, min_length, scan_bucket, bucket_bytes=bucket_bytes
    )
    return unnest_columns(
        with_spans(nested_df, spans_df),
        make_text_udf(_remove_spans, _RESULT_SCHEMA)("text", "edges"),
    )


def repeat_groups(
    documents: DataFrame,
    min_length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """List what ``remove_repeats`` removes as ``(group_id, length, n_occurrences, id, start)``.

    A group is one byte string, with one row per occurrence. Overlapping sections that always occur
    together are merged, so a passage shared by several documents is a single full-length group.
    If part of it also occurs elsewhere, that part forms its own group, and the passage may be
    reported as the pieces before and after it. To avoid quadratic output, periodic text is split
    every ``min_length`` bytes, and no occurrence crosses a split point.

    Edge cases are handled as in ``remove_repeats``. Duplicate rows all count towards
    ``n_occurrences`` but are deduplicated in the output.
    """
    nested_df = nest_columns(documents, text_col, *document_key(id_col, text_col))
    scan_bucket = partial(_list_repeated_sections, min_length=min_length)
    sections_df = stage_to_parquet(
        find_window_spans(
            nested_df,
            _read_bytes,
            min_length,
            scan_bucket,
            ["section binary"],
            bucket_bytes,
        )
    )
    ids_df = nested_df.select(*KEY_COLUMNS, F.col("row")[id_col].alias("id")).distinct()
    occurrences_df = (
        sections_df.join(_collapse_section_chains(sections_df), "section")
        .distinct()
        .join(ids_df, list(KEY_COLUMNS))
    )
    group_id = F.lower(F.hex("section")).alias("group_id")
    return occurrences_df.select(
        group_id, "length", "n_occurrences", F.col("id").alias(id_col), "start"
    )


def _collapse_section_chains(sections_df):
    """Return the first section and total length of each chain of co-occurring sections."""
    first_occurrence_df = sections_df.groupBy("section").agg(
        F.min(F.struct(*KEY_COLUMNS, "start", "end")).alias("first")
    )
    # Sections co-occur if their positions, relative to the first occurrence, have equal hash sums.
    position_hash = F.xxhash64(
        *KEY_COLUMNS, F.col("start") - F.col("first.start")
    ).cast("decimal(20)")
    layouts_df = (
        sections_df.join(first_occurrence_df, "section")
        .groupBy("section", "first")
        .agg(F.sum(position_hash).alias("layout"), F.count("*").alias("n_occurrences"))
        .select("section", "layout", "n_occurrences", "first.*")
    )
    partition_cols = [*KEY_COLUMNS, "layout", "n_occurrences"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        layouts_df.withColumn(
            "apart", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("chain", F.count_if("apart").over(window_spec))
        .groupBy(*partition_cols, "chain")
        .agg(
            F.min_by("section", F.struct("start", "end")).alias("section"),
            (F.max("end") - F.min("start")).alias("length"),
        )
        .select("section", "length", "n_occurrences")
    )


def _read_bytes(texts):
    data = b"".join(texts)
    bounds = arrays.sizes_to_offsets(list(map(len, texts)))
    return Symbols(np.frombuffer(data, np.uint8), bounds, partial(slices, data))


def _find_covered_spans(fragments, copies, min_length):
    index = EnhancedSuffixArray(fragments, copies, min_length)
    max_lengths = np.zeros(len(index.starts), np.int64)
    # Reverse order visits parents first, so each suffix ends up with its longest repeat.
    for length, first, stop in reversed(list(index.maximal_repeats())):
        max_lengths[first:stop] = length
    starts = index.starts[max_lengths > 0]
    max_lengths = max_lengths[max_lengths > 0]
    return fragment_spans(index.bounds, starts, starts + max_lengths)


def _list_repeated_sections(fragments, copies, min_length):
    index = EnhancedSuffixArray(fragments, copies, min_length)
    positions = list(
        zip(index.owner.tolist(), (index.starts - index.bounds[index.owner]).tolist())
    )
    occurrences = {"fragment": [], "start": [], "end": [], "section": []}
    for length, first, stop in index.maximal_repeats():
        fragment, start = positions[first]
        section_hash = xxhash.xxh3_128_digest(
            fragments[fragment][start : start + length]
        )
        for fragment, start in set(positions[first:stop]):
            for column, value in zip(
                occurrences.values(), (fragment, start, start + length, section_hash)
            ):
                column.append(value)
    return occurrences


def _remove_spans(texts, edges):
    removed, kept_slices = zip(
        *(split_runs(spans, len(text)) for text, spans in zip(texts, edges))
    )
    kept_bytes = [
        b"".join(text[part] for part in parts)
        for text, parts in zip(texts, kept_slices)
    ]
    return {
        "n_bytes": list(map(len, texts)),
        "n_removed": [
            len(text) - len(remaining) for text, remaining in zip(texts, kept_bytes)
        ],
        "removed": removed,
        "kept_bytes": kept_bytes,
    }
