"""Loading, storing, exporting and summarising person records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.parsing import parse_as
from tallyard.operators.aggregates import length_stats
from tallyard.operators.temporal import month_histogram
from tallyard.plans.people import by_name_length
from tallyard.sources.datasets import BIRTHS_BY_CITY, PEOPLE, PERSON_FILES
from tallyard.sources.files import read_export, write_outputs
from tallyard.sources.folders import (
    partition_values,
    read_partitioned,
    upsert_partitioned,
    write_partitioned,
)
from tallyard.sources.person_files import (
    parse_people,
    read_people_json,
    read_person_files,
    parse_valid_people,
    write_people_json,
)
from tallyard.sources.synthetic import generate_people
from tallyard.workspace import checkpoint_df, new_scratch_path


def list_birth_dates(
    spark: SparkSession,
    source: str,
    folders: str,
    city: str,
    json_lines: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Convert JSON person files to CSV partitioned by city and return one city's birth dates.

    Only that city's partition is read back. The dates are sorted as strings.
    """
    people_df = parse_valid_people(read_person_files(spark, source, json_lines))
    write_partitioned(people_df.select(*BIRTHS_BY_CITY.names), folders, "city", replace)
    return partition_values(spark, folders, BIRTHS_BY_CITY, "city", city, "birth_date")


def summarise_people(
    spark: SparkSession, source: str, output: str, json_lines: bool = False
) -> dict[str, DataFrame]:
    """Compute the mean name length and the most common birth months from JSON person files.

    Writes ``statistics`` (one row per birth month) and ``by_name_length`` (all people, sorted).
    """
    parsed_df = parse_valid_people(read_person_files(spark, source, json_lines))
    people_df = checkpoint_df(parsed_df.select("person_id", "name", "birth_date"))
    mean_length = length_stats(people_df, "name").select("mean_length").scalar()
    statistics_df = (
        month_histogram(people_df, parse_as("birth_date", "date"))
        .withColumnsRenamed({"month": "birth_month", "row_count": "people_count"})
        .withColumn("mean_name_length", mean_length)
    )
    return write_outputs(
        output,
        {"statistics": statistics_df, "by_name_length": by_name_length(people_df)},
    )


def load_person_files(
    spark: SparkSession, source: str, output: str, json_lines: bool = False
) -> dict[str, DataFrame]:
    """Load JSON person files as typed ``people``; write unparseable text to ``quarantine``."""
    raw_df = read_person_files(spark, source, json_lines, with_empty=True)
    column_exprs = {
        "birth_date": parse_as("birth_date", "date"),
        "body": F.when(~F.col("readable"), F.col("body")),
    }
    parsed_df = checkpoint_df(parse_people(raw_df).withColumns(column_exprs))
    outputs = {
        "people": parsed_df.filter("readable").select(*PEOPLE.schema.names),
        "quarantine": parsed_df.filter("NOT readable").select(
            *PERSON_FILES.schema.names
        ),
    }
    return write_outputs(output, outputs)


def export_people(
    spark: SparkSession, source: str, output: str, records_per_file: int = 10_000
) -> DataFrame:
    """Export people as JSON files of at most ``records_per_file`` records and read them back."""
    people_df = read_export(spark, source, PEOPLE, single_pass=True)
    write_people_json(people_df, output, records_per_file)
    return read_people_json(spark, output)


def store_people(
    spark: SparkSession, source: str, folders: str, replace: bool = False
) -> DataFrame:
    """Write people as CSV partitioned by city and read the table back."""
    people_df = read_export(spark, source, PEOPLE, single_pass=True)
    write_partitioned(people_df, folders, "city", replace)
    return read_partitioned(spark, folders, PEOPLE.schema, "city")


def apply_person_files(
    spark: SparkSession, source: str, folders: str, json_lines: bool = False
) -> DataFrame:
    """Upsert JSON person files into a table partitioned by city, moving rows whose city changed.

    The table must be new or written by ``store_people``. A valid file replaces the whole record.
    The job is idempotent, even after an interrupted run. Returns the table with each row's
    ``outcome``.
    """
    updates_df = checkpoint_df(
        parse_valid_people(read_person_files(spark, source, json_lines))
    )
    outcomes_df = upsert_partitioned(updates_df, folders, "city", "person_id")
    stored_df = read_partitioned(spark, folders, PEOPLE.schema, "city")
    return stored_df.join(outcomes_df, "person_id", "left").fillna("kept", "outcome")


def invent_people(
    spark: SparkSession,
    count: int,
    output: str,
    seed: int = 42,
    records_per_file: int = 10_000,
) -> DataFrame:
    """Write ``count`` synthetic people as JSON files, deterministically for a given seed."""
    write_people_json(generate_people(spark, count, seed), output, records_per_file)
    return read_people_json(spark, output)


def city_birth_dates_job(
    spark: SparkSession, data_dir: str, city: str = "South Pamela"
) -> DataFrame:
    """Run ``list_birth_dates`` on the table of person files."""
    return list_birth_dates(
        spark, PERSON_FILES.path(data_dir), new_scratch_path(spark, "births"), city
    )


def people_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``summarise_people`` on the table of person files and return the statistics."""
    output = new_scratch_path(spark, "people-statistics")
    return summarise_people(spark, PERSON_FILES.path(data_dir), output)["statistics"]


def person_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``load_person_files`` on the table of person files and return one row per file."""
    outputs = load_person_files(
        spark, PERSON_FILES.path(data_dir), new_scratch_path(spark, "person-load")
    )
    valid_df = outputs["people"].select(
        "person_id", F.lit(True).alias("readable"), *PEOPLE.schema.names[1:]
    )
    quarantined_df = outputs["quarantine"].select(
        "person_id", F.lit(False).alias("readable")
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def people_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``export_people`` on the people table."""
    return export_people(
        spark, PEOPLE.path(data_dir), new_scratch_path(spark, "people-json")
    )


def people_partitioned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``store_people`` on the people table."""
    return store_people(
        spark, PEOPLE.path(data_dir), new_scratch_path(spark, "people-by-city")
    )


def people_partition_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the people table partitioned by city, then run ``apply_person_files`` on it."""
    table_path = new_scratch_path(spark, "people-by-city")
    write_partitioned(PEOPLE.read(spark, data_dir), table_path, "city")
    return apply_person_files(spark, PERSON_FILES.path(data_dir), table_path)


def synthetic_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``invent_people`` with the same row count as the people table."""
    count = PEOPLE.read(spark, data_dir).count()
    return invent_people(spark, count, new_scratch_path(spark, "invented-people"))
