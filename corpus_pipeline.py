"""Pipeline that turns raw documents into a manifest of packed training sequences.

Each stage consumes the previous stage's output. Intermediate results are written to shared storage,
so losing an executor only requires recomputing the current stage.

Every stage processes the full text, treats null text as empty and returns empty output for empty
input. Null ids and other null columns do not affect processing, and all but the last stage pass
extra columns through unchanged, regardless of name. Duplicate rows are processed individually,
except in the deduplication stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.pii import redact_pii
from tallyard.llm.repetition import drop_repetitive
from tallyard.llm.reports import build_packing_manifest
from tallyard.llm.simhash import drop_near_duplicates
from tallyard.llm.tables import read_documents, read_table
from tallyard.workspace import stage_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including null and empty ones."""
    return drop_repetitive(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Identical rows are deduplicated too."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text. Documents with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text has changed."""
    return redact_pii(docs, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences. Null text is treated as empty."""
    return build_packing_manifest(docs)


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a directory of Parquet tables."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs
