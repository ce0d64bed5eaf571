"""Tests for operator behaviour with empty input, column name collisions and task retries."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyard.llm.cotraining import CotrainingSettings, classify_quality
from tallyard.llm.decontamination import find_contamination
from tallyard.llm.derivatives import derive_records
from tallyard.llm.extraction import extract_main_text
from tallyard.llm.packing import pack_pieces
from tallyard.llm.pii import redact_personal_data
from tallyard.llm.repeats import remove_repeats, repeat_groups
from tallyard.llm.repetition import measure_repetition
from tallyard.llm.simhash import near_duplicates
from tallyard.llm.substrings import remove_repeated_windows
from tallyard.llm.tokens import token_pieces
from tallyard.sources.files import literal_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)

ROWS = [
    (1, generate_text(1, 80)),
    (2, generate_text(1, 80)),
    (3, generate_text(2, 60_000)),
    *EDGE_CASE_ROWS,
]


def with_benchmark(df):
    return find_contamination(
        df, literal_table(df.sparkSession, [(1, "one")], "item_id int, text string")
    )


def with_labels(df):
    labels_df = literal_table(
        df.sparkSession, [(1, 1, 0), (9004, 0, 1)], "doc_id int, quality int, toxic int"
    )
    return classify_quality(df, labels_df, CotrainingSettings(rounds=1))


def as_pages(df):
    return extract_main_text(
        df.withColumns({"html": F.col("text"), "url": F.lit("http://a.example")})
    )


def as_archives(df):
    return derive_records(df, path_col="doc_id", content_col="text")


def as_pieces(df):
    return pack_pieces(df, capacity=10, length_col="doc_id")


OPERATORS = [
    near_duplicates,
    remove_repeats,
    repeat_groups,
    remove_repeated_windows,
    measure_repetition,
    redact_personal_data,
    token_pieces,
    as_pieces,
    with_benchmark,
    with_labels,
    as_pages,
    as_archives,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_conflicting_column_names_and_empty_input(spark, operator):
    docs_df = make_documents_df(spark, ROWS)
    baseline_df = operator(docs_df)
    result_df = operator(
        docs_df.select(
            "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )
    )
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    rows = result_df.collect()
    assert Counter(
        repr([row[name] for name in baseline_df.columns]) for row in rows
    ) == Counter(repr(list(row)) for row in baseline_df.collect())
    assert {
        row[name]
        for row in rows
        for name in set(result_df.columns) - set(baseline_df.columns)
    } <= {"extra"}

    empty_result_df = operator(make_documents_df(spark, []))
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (
        baseline_df.dtypes,
        [],
    )


@pytest.mark.parametrize(
    "operator", [near_duplicates, remove_repeated_windows, as_pieces]
)
def test_task_retries_do_not_change_results(spark, operator):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber()
                == TaskContext.get().partitionId()
                == 0
            ):
                raise OSError("made to fail by the test")

    docs_df = make_documents_df(spark, ROWS)
    flaky_df = docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema)
    assert Counter(map(repr, operator(flaky_df).collect())) == Counter(
        map(repr, operator(docs_df).collect())
    )
