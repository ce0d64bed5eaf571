"""Test the command-line interface."""

import json

import pytest

from tallyard.cli import JOBS, discover_analyses, build_parser, main
from tallyard.jobs import payments_sql
from tallyard.plans.roadworks_sql import LONGEST_ROADWORKS_BY_STATE
from tallyard.sources.datasets import TRANSACTIONS
from tallyard.streaming.payments import state_year_table
from tests.support import assert_matches_sql, read_rows, write_csv_export


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_generates_and_summarises_synthetic_people(spark, tmp_path, capsys):
    people_dir = str(tmp_path / "invented")
    stats_dir = str(tmp_path / "stats")
    main(
        [
            "invent-people",
            "--count",
            "12",
            "--records-per-file",
            "1",
            "--output",
            people_dir,
        ]
    )
    main(
        [
            "summarise-people",
            "--source",
            people_dir,
            "--json-lines",
            "--output",
            stats_dir,
            "--show=3",
        ]
    )

    records = [
        json.loads(file.read_text()) for file in tmp_path.glob("invented/*.json")
    ]
    assert sorted(record["person_id"] for record in records) == list(range(12))
    assert set(records[0]) == {
        "person_id",
        "imie",
        "adres",
        "data",
        "nr_telefonu",
        "miasto",
    }
    output_rows = spark.read.parquet(f"{stats_dir}/by_name_length").collect()
    assert sorted(row.person_id for row in output_rows) == list(range(12))
    assert "mean_name_length" in capsys.readouterr().out


def test_runs_streaming_job_to_completion(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    write_csv_export(
        tmp_path / "in" / "a.csv", TRANSACTIONS, read_rows(awkward_dir, TRANSACTIONS)
    )
    source_args = ["--location", str(tmp_path / "in"), "--file-format", "csv"]
    main(["track-state-years", *source_args, "--output", output_dir])
    assert_matches_sql(
        state_year_table(spark, output_dir).read(),
        payments_sql.STATE_YEAR_AMOUNTS,
        awkward_dir,
    )


def test_help_lists_every_analysis(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["analyse", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        analysis.__name__.replace("_", "-") in help_text
        for analysis in discover_analyses()
    )


def test_analysis_applies_options_and_saves_output(spark, sample_dir, tmp_path):
    command = [
        "analyse",
        "longest-roadworks-by-state",
        "--data-dir",
        sample_dir,
        "--year",
        "2019",
    ]
    with pytest.raises(SystemExit, match="2"):
        main(command)
    main([*command, "--save", str(tmp_path / "out")])
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(
        saved_df, LONGEST_ROADWORKS_BY_STATE.replace("2020", "2019"), sample_dir
    )
