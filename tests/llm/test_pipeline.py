"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import PIPELINE_STAGES, run
from tallyard.llm.reports import build_packing_manifest
from tallyard.sources.files import literal_table
from tallyard.workspace import stage_to_parquet
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text(9, 20)
TEXTS = [
    (1, generate_text(1, 3000)),
    (2, generate_text(2, 5) * 40),
    (3, generate_text(1, 3000) + " end"),
    (4, f"{generate_text(4, 80)} {QUESTION}"),
    (5, f"{generate_text(5, 80)} someone@example.org"),
    *[(6, generate_text(6, 80))] * 2,
    (None, generate_text(7, 80)),
    *EDGE_CASE_ROWS,
]


def table(spark, rows):
    return literal_table(
        spark,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    table(spark, TEXTS).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = literal_table(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs_df = table(spark, TEXTS).select(
        "*", *(F.lit(1).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in PIPELINE_STAGES[:-1]:
        docs_df = stage_to_parquet(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == expected_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 3, 4, 5, 6, 6],
        [0, 1, 4, 5, 6],
        [0, 1, 5, 6],
        [0, 1, 5, 6],
    ]
    redacted_row = docs_df.filter("doc_id = 5").first()
    assert (
        redacted_row.text == f"{generate_text(5, 80)} [EMAIL]"
        and redacted_row.n_chars == len(redacted_row.text)
    )

    def collect_pieces(df):
        return set(df.select("doc_id", "piece", "length", "ids_crc32").collect())

    assert collect_pieces(run(spark, corpus_dir)) == collect_pieces(
        build_packing_manifest(docs_df)
    )


@pytest.mark.parametrize(
    ("stage", "rows_out"), list(zip(dict(PIPELINE_STAGES).values(), (0, 6, 10, 10, 10)))
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, stage, rows_out
):
    assert (
        len(stage(spark, table(spark, EDGE_CASE_ROWS), corpus_dir).collect())
        == rows_out
    )
    assert stage(spark, table(spark, []), corpus_dir).collect() == []
