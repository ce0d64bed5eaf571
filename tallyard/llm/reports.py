"""Reports that run each operator on a full table and replace large outputs with checksums.

Use them to compare two runs without comparing the texts. Each report takes a Spark session and a
directory of Parquet tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.cotraining import classify_quality
from tallyard.llm.decontamination import find_contamination
from tallyard.llm.extraction import extract_main_text
from tallyard.llm.packing import pack_pieces
from tallyard.llm.pii import redact_personal_data
from tallyard.llm.pii_spans import BASE_KINDS
from tallyard.llm.repeats import remove_repeats
from tallyard.llm.repetition import measure_repetition
from tallyard.llm.simhash import near_duplicates
from tallyard.llm.substrings import remove_repeated_windows
from tallyard.llm.tables import read_documents, read_pages, read_table
from tallyard.llm.tokens import token_pieces


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id in its cluster."""
    clusters_df = near_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of 200 bytes or more, and hash the remaining bytes."""
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows, and hash the remaining text."""
    return remove_repeated_windows(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their checksum."""
    return pack_pieces(
        token_pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return measure_repetition(_read_texts(spark, data_dir)).drop("text")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    articles_df = extract_main_text(read_pages(spark, data_dir))
    return articles_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's co-trained quality and toxicity scores and its ``kept`` flag."""
    labels_df = read_table(spark, data_dir, "labels")
    scored_df = classify_quality(read_documents(spark, data_dir), labels_df)
    score_cols = scored_df.colRegex("`(quality|toxic)(_content|_page)?_score`")
    return scored_df.select("doc_id", "kept", score_cols)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the high-confidence ones."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(base_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return redact_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _read_texts(spark, data_dir):
    return read_documents(spark, data_dir).select("doc_id", "text")


def _array_size(array_col: str | Column) -> Column:
    return F.size(array_col).cast("bigint")
