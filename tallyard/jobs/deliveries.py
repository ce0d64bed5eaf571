"""Jobs that ingest raw CSV payment deliveries and upsert them into the payments table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.merge import latest_per_key, deduplicate_by_key
from tallyard.plans.deliveries import validate_payment_lines
from tallyard.sources.datasets import TRANSACTION_LINES, TRANSACTIONS
from tallyard.sources.deliveries import read_deliveries, read_lines
from tallyard.sources.files import read_export, write_outputs
from tallyard.sources.stored import AppendTable, KeyedTable
from tallyard.workspace import checkpoint_df, new_scratch_path

# Lineage of each ingested record: its source line, the run that wrote it and the upsert outcome.
_LINEAGE_SCHEMA = "struct<version: struct<delivery: bigint, line_id: bigint>, run: string, outcome: string>"


def _split_valid_and_invalid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and split them into typed payments and invalid lines with raw text."""
    is_valid = F.col("verdict") == "good"
    validated_df = validate_payment_lines(lines)
    validated_df = checkpoint_df(
        validated_df.withColumn("line", F.when(~is_valid, F.col("line")))
    )
    valid_df = validated_df.filter(is_valid).select(
        *lines.drop("file_name", "line").columns, "record.*"
    )
    invalid_df = validated_df.filter(~is_valid & (F.col("verdict") != "header")).drop(
        "record"
    )
    return valid_df, invalid_df


def load_deliveries(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Load plain or gzip CSV deliveries, validating every line against the payment schema.

    Writes the typed ``payments`` and a ``quarantine`` of invalid lines with their file name, raw
    text and verdict. Header lines are excluded from both.
    """
    valid_df, invalid_df = _split_valid_and_invalid(read_lines(spark, source))
    return write_outputs(output, {"payments": valid_df, "quarantine": invalid_df})


def get_quarantine_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the quarantine table written by ``apply_deliveries``, one row per invalid line."""
    return KeyedTable(
        spark, f"{store}/quarantine", ["delivery", "file_name", "line_id"]
    )


def apply_deliveries(
    spark: SparkSession, source: str, store: str, initial: str | None = None
) -> DataFrame:
    """Upsert delivered payments into ``store/payments``, keeping the latest line per ``txn_id``.

    A new store is seeded from the ``initial`` export, if given. Invalid lines are written to
    ``store/quarantine``. Each record is versioned by its source delivery and line, and only a newer
    version replaces it, so reapplying a delivery is idempotent, even after later deliveries.
    Returns the table with an ``outcome`` column showing what this run did to each row.
    """
    table = KeyedTable(spark, f"{store}/payments", ["txn_id"])
    if initial is not None and not table.exists():
        seed_df = read_export(spark, initial, TRANSACTIONS, single_pass=True)
        table.replace(
            deduplicate_by_key(seed_df, "txn_id").withColumn(
                "origin", F.lit(None).cast(_LINEAGE_SCHEMA)
            )
        )

    lines = read_deliveries(spark, source, AppendTable(spark, f"{store}/deliveries"))
    valid_df, invalid_df = _split_valid_and_invalid(lines)
    get_quarantine_table(spark, store).upsert(invalid_df)

    run_id = uuid.uuid4().hex
    version = F.struct("delivery", "line_id")
    changes = latest_per_key(valid_df, ["txn_id"], ["delivery", "line_id"])
    target_df = table.read_or_empty(
        changes.withColumn("origin", F.lit(None).cast(_LINEAGE_SCHEMA))
    )
    target_versions = target_df.select(
        "txn_id", "origin.version", F.lit("updated").alias("outcome")
    )
    lineage = F.struct(
        version, F.lit(run_id), F.coalesce("outcome", F.lit("inserted"))
    ).cast(_LINEAGE_SCHEMA)
    table.upsert(
        changes.join(target_versions, "txn_id", "left")
        .filter(F.isnull("version") | (version > F.col("version")))
        .select(*TRANSACTIONS.schema.names, lineage.alias("origin"))
    )
    outcome = F.when(F.col("origin.run") == run_id, F.col("origin.outcome")).otherwise(
        "kept"
    )
    return table.read().select(*TRANSACTIONS.schema.names, outcome.alias("outcome"))


def transaction_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``load_deliveries`` on the transaction lines table and return the valid payments."""
    output = new_scratch_path(spark, "delivery-load")
    return load_deliveries(spark, TRANSACTION_LINES.path(data_dir), output)["payments"]


def transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``apply_deliveries`` on a store seeded from the payments table."""
    store = new_scratch_path(spark, "payment-store")
    return apply_deliveries(
        spark,
        TRANSACTION_LINES.path(data_dir),
        store,
        initial=TRANSACTIONS.path(data_dir),
    )
