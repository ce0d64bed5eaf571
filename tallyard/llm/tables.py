"""Readers for the corpus tables in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.skew import ensure_parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents ``(doc_id, text, lang, source, n_chars)``, partitioned to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pages ``(page_id, url, html)``, partitioned to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, "pages"))
