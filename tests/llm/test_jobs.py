"""Tests for the CLI jobs that turn web pages into training sequences."""

import pytest

from tallyard.cli import run_job
from tallyard.llm.jobs import JOBS
from tallyard.sources.files import literal_table
from tests.llm.corpus import generate_text
from tests.llm.test_derivatives import RECORDS


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        run_job("llm", JOBS, [job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_each_job_reads_previous_job_output(spark, tmp_path):
    texts = [
        f"{generate_text(1, 60)} {generate_text(3, 40)}",
        f"{generate_text(3, 40)} {generate_text(2, 60)}",
        "too short",
    ]
    rows = [
        (doc_id, "http://a.example/", f"<nav>menu</nav><p>{text}")
        for doc_id, text in enumerate(texts)
    ]
    source_path = str(tmp_path / "pages")
    literal_table(spark, rows, "doc_id bigint, url string, html string").write.parquet(
        source_path
    )
    for job in (
        "extract-articles",
        "cut-repeated-words",
        "filter-repetitive",
        "redact",
        "pack",
    ):
        run_job(
            "llm", JOBS, [job, "--source", source_path, "--output", str(tmp_path / job)]
        )
        source_path = str(tmp_path / job / "documents")

    cleaned_rows = (
        spark.read.parquet(f"{tmp_path}/redact/documents").orderBy("doc_id").collect()
    )
    assert [row.text for row in cleaned_rows] == [
        generate_text(1, 60),
        generate_text(2, 60),
    ]
    (sequence,) = spark.read.parquet(f"{tmp_path}/pack/sequences").collect()
    assert (
        sorted(sequence.doc_ids) == [0, 1]
        and len(sequence.ids) == 4 * sequence.n_tokens
    )


def test_derive_archives_writes_one_directory_per_record_type(spark, tmp_path):
    (tmp_path / "in.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "in.warc.gz").write_bytes(b"not zipped, on purpose")
    options = [f"--source={tmp_path}/in.*", f"--output={tmp_path}", "--tolerate-broken"]
    run_job("llm", JOBS, ["derive-archives", *options])
    (unused_file,) = spark.read.parquet(f"{tmp_path}/unused_files").collect()
    assert unused_file.path.endswith("in.warc.gz")
    assert {file.parent.name for file in tmp_path.glob("*/*.gz")} == {
        "metadata",
        "conversion",
    }
