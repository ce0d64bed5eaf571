"""Analyses of identity records: their PESEL national IDs and card numbers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.identifiers import (
    CARD_PATTERN,
    PESEL_PATTERN,
    card_validation_status,
    pesel_validation_status,
)
from tallyard.functions.parsing import is_full_match
from tallyard.operators.aggregates import group_counts
from tallyard.operators.components import group_linked_records
from tallyard.operators.identifiers import (
    decode_cards,
    decode_pesel,
    validate_cards,
    validate_pesel,
)
from tallyard.sources.datasets import IDENTITIES


def with_validity_flags(identities: DataFrame) -> DataFrame:
    """Add ``valid_pesel`` and ``valid_cc`` to batch or streaming identity records."""
    return validate_cards(validate_pesel(identities, "national_id"), "cc_number")


def national_id_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the birth date and sex from each valid national ID."""
    decoded = decode_pesel(IDENTITIES.read(spark, data_dir), "national_id")
    return decoded.drop("cc_number", "national_id")


def card_number_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the network, issuer prefix and last four digits from each valid card number."""
    decoded = decode_cards(IDENTITIES.read(spark, data_dir), "cc_number")
    return decoded.drop("cc_number", "national_id")


def identifier_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count national IDs and card numbers by validation status: valid or the failure reason."""
    statuses = IDENTITIES.read(spark, data_dir).select(
        pesel_validation_status("national_id").alias("national_id"),
        card_validation_status("cc_number").alias("cc_number"),
    )
    unpivoted = statuses.unpivot([], statuses.columns, "identifier", "verdict")
    total_records = F.sum("record_count").over(Window.partitionBy("identifier"))
    return group_counts(
        unpivoted, ["identifier", "verdict"], "record_count"
    ).withColumn("record_share", F.col("record_count") / total_records)


def national_id_zero_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad and revalidate national IDs that lost leading zeros when stored as numbers.

    An ID with a valid date has at most three leading zeros, so shorter values are skipped.
    """
    padded = (
        IDENTITIES.read(spark, data_dir)
        .filter(is_full_match("national_id", "[0-9]{8,10}"))
        .select(
            "identity_id",
            "national_id",
            F.lpad("national_id", 11, "0").alias("padded_id"),
        )
    )
    return validate_pesel(padded, "padded_id", out="repaired")


def birth_cohorts_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct people by birth year and sex, using valid national IDs."""
    id_counts = group_counts(
        IDENTITIES.read(spark, data_dir), ["national_id"], "records"
    )
    return (
        decode_pesel(id_counts, "national_id")
        .groupBy(F.year("birth_date").alias("birth_year"), "sex")
        .agg(
            F.sum("records").alias("record_count"), F.count("sex").alias("person_count")
        )
        .filter(F.col("person_count") > 0)
    )


def identity_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of records linked by a shared national ID or card number.

    Only well-formed identifiers create links. All-zero values are placeholders and are ignored.
    """

    def link_key(column: str, pattern: str) -> Column:
        return F.when(
            is_full_match(column, rf"(?!0+\z){pattern}"), F.col(column)
        ).alias(column)

    link_keys = IDENTITIES.read(spark, data_dir).select(
        "identity_id",
        link_key("national_id", PESEL_PATTERN),
        link_key("cc_number", CARD_PATTERN),
    )
    return group_linked_records(link_keys, "identity_id", ["national_id", "cc_number"])
