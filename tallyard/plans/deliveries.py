"""Data quality reports on the raw payment CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.sources.datasets import TRANSACTION_LINES, TRANSACTIONS
from tallyard.sources.deliveries import (
    VERDICTS,
    validate_lines,
    infer_field_types,
    read_lines,
)

# The header starts with a comma because the record number column is unnamed.
HEADER_PREFIX = ",trans_date_trans_time,"


def validate_payment_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed payment ``record`` and validation ``verdict`` to each raw CSV line."""
    return validate_lines(lines, TRANSACTIONS.schema, "txn_id", HEADER_PREFIX)


def transaction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's valid lines and its rejected lines by reason."""
    validated = validate_payment_lines(
        read_lines(spark, TRANSACTION_LINES.path(data_dir))
    )
    counts = (
        F.count_if(F.col("verdict") == status).alias(status) for status in VERDICTS
    )
    return (
        validated.groupBy("file_name")
        .agg(F.count("*").alias("line_count"), *counts)
        .withColumnRenamed("header", "headers")
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column types from all its values to detect schema drift."""
    lines = read_lines(spark, TRANSACTION_LINES.path(data_dir))
    columns = TRANSACTIONS.schema.names
    return infer_field_types(
        lines, len(columns), HEADER_PREFIX, [columns.index("cc_number") + 1]
    )
