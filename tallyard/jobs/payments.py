"""Reports on the card-payment export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.columns import all_not_null
from tallyard.functions.dates import age_years
from tallyard.operators.aggregates import group_stats
from tallyard.operators.skew import ensure_parallelism
from tallyard.plans.payments import (
    ADULT_AGE,
    card_trends,
    top_fraud_payments,
    payment_time_spans,
    state_year_amount_stats,
    profile_underage_payments,
)
from tallyard.sources.datasets import TRANSACTIONS
from tallyard.sources.files import (
    is_parquet,
    literal_table,
    read_csv,
    read_export,
    write_csv,
    write_outputs,
)
from tallyard.workspace import new_scratch_path


def build_payment_reports(payments: DataFrame) -> DataFrame:
    """Compute count, mean, min and max by ``report`` and ``label`` for eight reports in one scan."""
    gender = F.col("gender")
    amt = F.col("amt")
    age = age_years("ts", "dob")
    no_filter = F.lit(True)
    overall_label = F.lit("all")
    # Report name -> (filter condition, group label, measure).
    reports = {
        "city_pop_by_gender": (no_filter, gender, F.col("city_pop")),
        "amount_by_gender": (no_filter, gender, amt),
        "amount_by_category": (no_filter, F.col("category"), amt),
        "amount_by_job": (no_filter, F.col("job"), amt),
        "female_cities": (gender == "F", F.col("city"), amt),
        "male_states": (gender == "M", F.col("state"), amt),
        "amount_overall": (no_filter, overall_label, amt),
        "under_21": (age < ADULT_AGE, overall_label, age),
    }
    stack_exprs = []
    for name, (condition, label, measure) in reports.items():
        stack_exprs += [F.when(condition, name), label, measure.cast("double")]
    unpivoted_df = payments.select(
        F.stack(F.lit(len(reports)), *stack_exprs).alias("report", "label", "value")
    )
    stats = group_stats(
        unpivoted_df.filter(all_not_null("report")), ["report", "label"], "value"
    )

    # Always include these two reports, with a count of 0 if no payments match.
    required_reports = literal_table(
        payments.sparkSession,
        [("amount_overall", "all"), ("under_21", "all")],
        "report string, label string",
    )
    return (
        stats.join(required_reports, ["report", "label"], "full")
        .fillna({"row_count": 0})
        .withColumnRenamed("row_count", "txn_count")
    )


def report_payments(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Profile a payment export by gender, category, occupation, location and age.

    Writes ``reports``, the ``under_21_profile`` and the ``time_spans`` of frauds and all payments.
    """
    payments = read_export(spark, source, TRANSACTIONS)
    results = {
        "reports": build_payment_reports(payments),
        "under_21_profile": profile_underage_payments(payments),
        "time_spans": payment_time_spans(payments),
    }
    return write_outputs(output, results)


def review_years(spark: SparkSession, source: str, output: str) -> dict[str, DataFrame]:
    """Summarise a payment export by state and year.

    Writes ``yearly_stats``, each category's ``top_frauds`` and the ``card_trends``.
    """
    payments = read_export(spark, source, TRANSACTIONS)
    results = {
        "yearly_stats": state_year_amount_stats(payments),
        "top_frauds": top_fraud_payments(payments),
        "card_trends": card_trends(payments),
    }
    return write_outputs(output, results)


def export_payments(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export payments as gzip CSV with a header, and return the data read back from the files."""
    payments = read_export(spark, source, TRANSACTIONS, single_pass=True)
    write_csv(ensure_parallelism(payments) if is_parquet(source) else payments, output)
    return read_csv(spark, output, TRANSACTIONS.schema)


def transaction_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``export_payments`` on the payments table."""
    return export_payments(
        spark, TRANSACTIONS.path(data_dir), new_scratch_path(spark, "payment-csv")
    )


def transaction_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``report_payments`` on the payments table and return the reports."""
    output = new_scratch_path(spark, "payment-report")
    return report_payments(spark, TRANSACTIONS.path(data_dir), output)["reports"]


def yearly_transaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``review_years`` on the payments table and return the yearly statistics."""
    output = new_scratch_path(spark, "yearly-review")
    return review_years(spark, TRANSACTIONS.path(data_dir), output)["yearly_stats"]
