"""Cross-dataset analyses of payments against cities, identities and road works."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.columns import all_not_null
from tallyard.functions.numbers import sum_money
from tallyard.operators.aggregates import group_totals
from tallyard.operators.identifiers import decode_cards, decode_pesel
from tallyard.operators.joins import validate_against_reference, join_with_suffix
from tallyard.operators.temporal import count_open_intervals
from tallyard.sources.datasets import CITIES, IDENTITIES, ROADWORKS, TRANSACTIONS


def state_spending_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending per resident and frauds per million residents by state and year.

    A state's population is the sum of its city populations.
    """
    spending = (
        TRANSACTIONS.read(spark, data_dir)
        .groupBy("state", F.year("ts").alias("txn_year"))
        .agg(
            F.count("*").alias("txn_count"),
            sum_money("amt").alias("total_amt"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
    )
    state_populations = group_totals(
        CITIES.read(spark, data_dir), ["state_id"], "population", "state_population"
    )
    return join_with_suffix(
        spending, state_populations, {"state": "state_id"}, "left"
    ).select(
        *spending.columns,
        "state_population",
        F.try_divide("total_amt", "state_population").alias("amt_per_resident"),
        F.try_divide(F.col("fraud_count") * 1e6, "state_population").alias(
            "frauds_per_million"
        ),
    )


def transaction_city_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the city and city population on payments with the city reference table.

    A (state, city) pair is 'unlisted' if it has no reference row, 'agrees' if every payment's
    population matches one of its reference rows, and otherwise 'differs'.
    """
    reference_cities = CITIES.read(spark, data_dir).withColumnsRenamed(
        {"state_id": "state", "population": "city_pop"}
    )
    match_counts = validate_against_reference(
        TRANSACTIONS.read(spark, data_dir),
        reference_cities,
        ["state", "city"],
        ["city_pop"],
    )
    status = (
        F.when(F.col("entry_count") == 0, "unlisted")
        .when(F.col("confirmed_count") == F.col("claim_count"), "agrees")
        .otherwise("differs")
    )
    return match_counts.select(
        "state",
        "city",
        F.col("claim_count").alias("txn_count"),
        F.col("entry_count").alias("listed_cities"),
        F.col("confirmed_count").alias("agreeing_count"),
        status.alias("status"),
    )


def cardholder_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the birth date and gender on each card's payments against its national IDs.

    A card is 'unknown' without a decodable ID. Otherwise it is 'confirmed' if all of its payments
    match one of its IDs, 'partial' if some do, and 'mismatch' if none do.
    """
    payments = TRANSACTIONS.read(spark, data_dir).filter(all_not_null("cc_number"))
    decoded = decode_pesel(
        IDENTITIES.read(spark, data_dir), "national_id"
    ).withColumnsRenamed({"birth_date": "dob", "sex": "gender"})
    status = (
        F.when(F.col("complete_entries") == 0, "unknown")
        .when(F.col("confirmed_count") == F.col("claim_count"), "confirmed")
        .when(F.col("confirmed_count") == 0, "mismatch")
        .otherwise("partial")
    )
    return validate_against_reference(
        payments, decoded, ["cc_number"], ["dob", "gender"]
    ).select(
        "cc_number",
        F.col("claim_count").alias("txn_count"),
        F.col("entry_count").alias("identity_count"),
        "confirmed_count",
        status.alias("status"),
    )


def card_network_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card counts, spending and frauds by card network and year.

    Invalid card numbers are grouped under 'invalid'. Payments are pre-aggregated by card and year,
    so each number is validated once per year rather than once per row.
    """
    card_totals = (
        TRANSACTIONS.read(spark, data_dir)
        .groupBy("cc_number", F.year("ts").alias("txn_year"))
        .agg(
            F.count("*").alias("payments"),
            sum_money("amt", rounded=False).alias("spent"),
            F.count_if("is_fraud").alias("frauds"),
        )
    )
    decoded = decode_cards(card_totals, "cc_number").fillna({"network": "invalid"})
    return decoded.groupBy("network", "txn_year").agg(
        F.sum("payments").alias("txn_count"),
        F.count("cc_number").alias("card_count"),
        sum_money("spent").alias("total_amt"),
        F.sum("frauds").alias("fraud_count"),
    )


def spending_during_roadworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's payments during active road works with its payments at other times."""
    city_keys = ["state", "city"]
    payments = TRANSACTIONS.read(spark, data_dir).filter(all_not_null(*city_keys, "ts"))
    with_open_counts = count_open_intervals(
        payments.select(*city_keys, "ts", "amt"),
        ROADWORKS.read(spark, data_dir),
        city_keys,
        ts="ts",
        start="start_time",
        end="end_time",
    )
    has_open_works = F.col("open_count") > 0
    return with_open_counts.groupBy(*city_keys).agg(
        F.count("*").alias("txn_count"),
        F.count_if(has_open_works).alias("during_count"),
        F.avg(F.when(has_open_works, F.col("amt"))).alias("mean_amt_during"),
        F.avg(F.when(~has_open_works, F.col("amt"))).alias("mean_amt_otherwise"),
        F.max("open_count").alias("max_open_works"),
    )
