"""Identifier validation and decoding. All operators are shuffle-free and support streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.identifiers import (
    card_network,
    parse_card_number,
    is_luhn_valid,
    pesel_birth_date,
    is_pesel_checksum_valid,
    pesel_sex,
    parse_pesel,
)
from tallyard.operators.columns import with_non_inlined_column


def validate_pesel(df: DataFrame, col: str, out: str = "valid_pesel") -> DataFrame:
    """Flag rows whose national ID has a valid format and checksum. The date is not validated."""
    parsed_df = with_non_inlined_column(df, "_value", parse_pesel(col))
    return parsed_df.withColumn(out, is_pesel_checksum_valid(F.col("_value"))).drop(
        "_value"
    )


def validate_cards(df: DataFrame, col: str, out: str = "valid_cc") -> DataFrame:
    """Flag rows whose card number has a valid format and passes the Luhn check."""
    parsed_df = with_non_inlined_column(df, "_value", F.array(*parse_card_number(col)))
    return parsed_df.withColumn(
        out, is_luhn_valid(F.get("_value", 0), F.get("_value", 1))
    ).drop("_value")


def decode_pesel(df: DataFrame, col: str) -> DataFrame:
    """Add ``valid_pesel``, plus ``birth_date`` and ``sex`` for valid IDs with a valid date."""
    pesel = F.col("_value")
    return (
        with_non_inlined_column(df, "_value", parse_pesel(col))
        .withColumn("valid_pesel", is_pesel_checksum_valid(pesel))
        .withColumn("birth_date", F.when(F.col("valid_pesel"), pesel_birth_date(pesel)))
        .withColumn("sex", F.when(F.col("birth_date").isNotNull(), pesel_sex(pesel)))
        .drop("_value")
    )


def decode_cards(df: DataFrame, col: str) -> DataFrame:
    """Add ``valid_cc``, plus ``network``, ``issuer_prefix`` and ``last_four`` for valid cards."""
    card_fields = {
        "network": card_network(col),
        "issuer_prefix": F.substring(col, 1, 6),
        "last_four": F.substring(col, -4, 4),
    }
    return validate_cards(df, col).withColumns(
        {name: F.when(F.col("valid_cc"), expr) for name, expr in card_fields.items()}
    )
