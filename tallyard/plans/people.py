"""Analyses of person records and their source JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.columns import empty_to_null, normalize_text
from tallyard.operators.ranking import longest_values
from tallyard.operators.repeats import find_duplicate_records
from tallyard.sources.datasets import PEOPLE, PERSON_FILES
from tallyard.sources.person_files import discover_fields, read_person_files


def by_name_length(people: DataFrame) -> DataFrame:
    """Rank names by descending length as ``list_position``, breaking ties by ``person_id``."""
    return longest_values(
        people.select("person_id", "name"), "name", tiebreak=["person_id"]
    )


def names_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all people by name length in code points, longest first."""
    return by_name_length(PEOPLE.read(spark, data_dir))


def json_field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each key and JSON type in the raw person files."""
    return discover_fields(read_person_files(spark, PERSON_FILES.path(data_dir)))


def repeated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """List person records that duplicate a record with a lower ID.

    All five attributes must match, ignoring case and surrounding spaces. Records with name,
    address and phone all missing are excluded because they cannot identify a person.
    """
    match_keys = {
        name: empty_to_null(normalize_text(name)) for name in PEOPLE.schema.names[1:]
    }
    is_identifiable = F.coalesce(
        match_keys["name"], match_keys["address"], match_keys["phone"]
    ).isNotNull()
    people = PEOPLE.read(spark, data_dir).filter(is_identifiable)
    duplicates = find_duplicate_records(people, "person_id", list(match_keys.values()))
    return duplicates.toDF("person_id", "first_person_id", "record_count")
