"""Test reports that have a SQL equivalent against their reference queries."""

import duckdb
import pytest

from tallyard.llm import reports, reports_sql
from tallyard.sources.files import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sample_rows
from tests.support import assert_same_rows

EXPECTED_SQL = {
    reports.repeated_words_report: reports_sql.WORDS_OUTSIDE_REPEATED_WINDOWS,
    reports.contamination_report: reports_sql.BENCHMARK_HITS,
}


@pytest.mark.parametrize("report", EXPECTED_SQL, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, sample_dir, tmp_path, report):
    items = [
        *sample_rows(sample_dir, "benchmark", ["item_id", "text"]),
        (99, "Repeated row"),
    ]
    tables = {
        "documents": make_documents_df(
            spark, [*sample_rows(sample_dir), *EDGE_CASE_ROWS]
        ),
        "benchmark": literal_table(
            spark, [*items, (100, None)], "item_id bigint, text string"
        ),
    }
    connection = duckdb.connect()
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{tmp_path}/{name}.parquet/*.parquet'"
        )
    actual = report(spark, str(tmp_path))
    expected = connection.sql(EXPECTED_SQL[report])
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())
