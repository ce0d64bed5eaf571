"""Analyses of card payments. Rows are not deduplicated unless stated otherwise."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import all_not_null
from tallyard.functions.dates import age_years, month_start
from tallyard.functions.numbers import trend_direction, sum_money
from tallyard.operators.aggregates import (
    group_deviation,
    group_outliers,
    one_way_anova,
    yearly_stats,
)
from tallyard.operators.profile import (
    STATISTICS,
    approx_quartiles,
    counted_quartiles,
    profile,
)
from tallyard.operators.ranking import (
    first_last,
    frequent_values,
    rank_by_count,
    top_k_candidates,
    top_k_per_group,
)
from tallyard.operators.temporal import time_span_agg, filter_under_age
from tallyard.operators.trends import trend_counts
from tallyard.sources.datasets import TRANSACTIONS

ADULT_AGE = 21


def state_year_amount_stats(payments: DataFrame) -> DataFrame:
    """Compute count, mean, min and max amount by state and year, for batch or streaming input."""
    return yearly_stats(payments, ["state"], "ts", "amt").toDF(
        "state", "txn_year", "txn_count", "avg_amt", "min_amt", "max_amt"
    )


def top_payments_by_category(payments: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` largest payments per category with ``amt_rank``; ties go to the lower ID."""
    with_amount = payments.filter(all_not_null("amt"))
    return top_k_per_group(
        with_amount, ["category"], "amt", k, tiebreak=["txn_id"], out="amt_rank"
    )


def top_fraud_payments(payments: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` largest fraudulent payments per category, with card number and timestamp."""
    return top_payments_by_category(payments.filter("is_fraud"), k).select(
        "category", "amt_rank", "txn_id", "ts", "cc_number", "amt"
    )


def card_trends(payments: DataFrame) -> DataFrame:
    """Count rising, falling and flat consecutive payments per card and classify the trend."""
    valid_payments = payments.filter(all_not_null("cc_number", "ts"))
    trends = trend_counts(valid_payments, ["cc_number"], ["ts", "txn_id"], "amt")
    return trends.withColumnRenamed("row_count", "txn_count")


def filter_underage_payments(payments: DataFrame) -> DataFrame:
    """Filter to payments by cardholders under 21 by calendar year.

    Adds ``transaction_year``, ``birth_year`` and ``age``.
    """
    with_years = payments.withColumns(
        {"transaction_year": F.year("ts"), "birth_year": F.year("dob")}
    )
    return filter_under_age(with_years, "ts", "dob", ADULT_AGE)


def profile_underage_payments(payments: DataFrame) -> DataFrame:
    """Compute summary statistics for the year and age columns of payments by under-21s."""
    stats = [name for name in STATISTICS if name != "null_count"]
    columns = ["transaction_year", "birth_year", "age"]
    return profile(
        filter_underage_payments(payments), columns, stats, quartiles=counted_quartiles
    )


def payment_time_spans(payments: DataFrame) -> DataFrame:
    """Compute the first-to-last payment time span per ``scope`` ('all', 'fraud') in one pass."""
    fraud_ts = F.when(F.col("is_fraud"), F.col("ts"))
    return (
        payments.agg(
            time_span_agg("ts").alias("all"), time_span_agg(fraud_ts).alias("fraud")
        )
        .unpivot([], ["all", "fraud"], "scope", "span")
        .select("scope", "span.*")
        .withColumnRenamed("row_count", "txn_count")
    )


def fraud_aggregates() -> list[Column]:
    """Return aggregates for total, labelled and fraud counts, and the labelled rows' fraud rate."""
    return [
        F.count("*").alias("txn_count"),
        F.count("is_fraud").alias("labelled_count"),
        F.count_if("is_fraud").alias("fraud_count"),
        F.try_divide(F.count_if("is_fraud"), F.count("is_fraud")).alias("fraud_rate"),
    ]


def female_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all city names by the number of payments made by women, in descending order."""
    female_payments = TRANSACTIONS.read(spark, data_dir).filter(F.col("gender") == "F")
    return rank_by_count(female_payments, ["city"], out="txn_count")


def male_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by the number of payments made by men, in ascending order."""
    male_payments = TRANSACTIONS.read(spark, data_dir).filter(F.col("gender") == "M")
    return rank_by_count(male_payments, ["state"], ascending=True, out="txn_count")


def transaction_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile amounts and city populations: counts, mean, stddev, min, max and exact quartiles."""
    return profile(TRANSACTIONS.read(spark, data_dir), ["amt", "city_pop"], exact=True)


def job_amount_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each occupation's mean amount from the overall mean."""
    deviations = group_deviation(TRANSACTIONS.read(spark, data_dir), ["job"], "amt")
    return deviations.withColumnsRenamed(
        {"value_count": "amt_count", "group_mean": "job_mean"}
    )


def job_effect_on_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether occupation affects the payment amount using one-way ANOVA."""
    payments_with_job = TRANSACTIONS.read(spark, data_dir).filter(all_not_null("job"))
    return one_way_anova(payments_with_job, ["job"], "amt").withColumnsRenamed(
        {"value_count": "txn_count", "group_count": "job_count"}
    )


def job_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct payments over three standard deviations from their occupation's mean amount."""
    payments_with_job = TRANSACTIONS.read(spark, data_dir).filter(all_not_null("job"))
    return (
        group_outliers(payments_with_job, ["job"], "amt")
        .select(
            "txn_id",
            "job",
            "amt",
            "is_fraud",
            F.col("group_mean").alias("job_mean"),
            "z_score",
        )
        .distinct()
    )


def under_21_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments by cardholders under 21, with their age in calendar and completed years."""
    return filter_underage_payments(TRANSACTIONS.read(spark, data_dir)).select(
        "txn_id",
        "cc_number",
        "amt",
        "transaction_year",
        "birth_year",
        "age",
        age_years("ts", "dob", exact=True).alias("completed_years"),
    )


def under_21_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the transaction year, birth year and age on payments by cardholders under 21."""
    return profile_underage_payments(TRANSACTIONS.read(spark, data_dir))


def first_last_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest and latest payments by event time rather than arrival order."""
    timestamped = TRANSACTIONS.read(spark, data_dir).filter(all_not_null("ts"))
    return first_last(
        timestamped.select("txn_id", "ts", "cc_number", "amt", "category"),
        ["ts", "txn_id"],
    )


def fraud_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the months from first to last payment, for fraudulent payments and overall."""
    return payment_time_spans(TRANSACTIONS.read(spark, data_dir))


def top_amounts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three largest payments in each category, fraudulent or not."""
    candidates = top_k_candidates(
        TRANSACTIONS.read(spark, data_dir), ["category"], "amt"
    )
    return top_payments_by_category(candidates).select(
        "category", "amt_rank", "txn_id", "amt"
    )


def top_frauds_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three largest fraudulent payments in each category."""
    return top_fraud_payments(TRANSACTIONS.read(spark, data_dir))


def card_amount_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each card by whether its consecutive payment amounts rise or fall more often."""
    return card_trends(TRANSACTIONS.read(spark, data_dir))


def card_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each card: payments, frauds, total spent, and its span from first to last use."""
    return (
        TRANSACTIONS.read(spark, data_dir)
        .filter(all_not_null("cc_number"))
        .groupBy("cc_number")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if("is_fraud").alias("fraud_count"),
            sum_money("amt").alias("total_amt"),
            time_span_agg("ts").dropFields("row_count").alias("span"),
        )
        .select("cc_number", "txn_count", "fraud_count", "total_amt", "span.*")
    )


def fraud_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and mean fraud amount by category and ten-year age band."""
    age = age_years("ts", "dob")
    return (
        TRANSACTIONS.read(spark, data_dir)
        .groupBy("category", F.when(age >= 0, age - age % 10).alias("age_from"))
        .agg(
            *fraud_aggregates(),
            F.avg(F.when(F.col("is_fraud"), F.col("amt"))).alias("mean_fraud_amt"),
        )
    )


def state_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each state's spending rose or fell from the previous calendar month."""
    state_window = Window.partitionBy("state").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(state_window) == F.add_months(
        "month_start", -1
    )
    return (
        TRANSACTIONS.read(spark, data_dir)
        .filter(all_not_null("ts", "amt"))
        .groupBy("state", month_start("ts").alias("month_start"))
        .agg(sum_money("amt").alias("total_amt"))
        .withColumn(
            "previous_amt",
            F.when(is_consecutive, F.lag("total_amt").over(state_window)),
        )
        .withColumn("direction", trend_direction("total_amt", "previous_amt"))
    )


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quartiles by state and year in one pass, within 0.05% rank error."""
    return (
        TRANSACTIONS.read(spark, data_dir)
        .groupBy("state", F.year("ts").alias("txn_year"))
        .agg(
            F.count("amt").alias("amt_count"),
            F.min("amt").alias("min_amt"),
            *approx_quartiles("amt"),
            F.max("amt").alias("max_amt"),
        )
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards by category and month, with 2% relative standard deviation."""
    return (
        TRANSACTIONS.read(spark, data_dir)
        .filter(all_not_null("ts", "cc_number"))
        .groupBy("category", month_start("ts").alias("month_start"))
        .agg(
            F.count("*").alias("txn_count"),
            F.approx_count_distinct("cc_number", rsd=0.02).alias("approx_cards"),
        )
    )


def approx_frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities with at least 0.2% of women's payments, without counting every city."""
    female_payments = TRANSACTIONS.read(spark, data_dir).filter(F.col("gender") == "F")
    return frequent_values(female_payments, "city", support=0.002)
