"""Sparse feature vectors with a dedicated index for each category."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import all_not_null
from tallyard.operators.ordering import with_global_row_number
from tallyard.operators.skew import Lookup
from tallyard.workspace import new_scratch_path


def build_category_index(df: DataFrame, category_col: str) -> tuple[Lookup, int]:
    """Return a lookup from non-null category to zero-based index (``place``), and its size."""
    numbered_df = with_global_row_number(
        df.filter(all_not_null(category_col)).select(category_col).distinct(),
        [category_col],
    )
    lookup = Lookup(
        numbered_df.select(category_col, (F.col("list_position") - 1).alias("place")),
        [category_col],
    )
    return lookup, lookup.table.count()


def sparse_entry(index: Column, value: Column) -> Column:
    """Build a struct holding the index and value of one sparse vector entry."""
    return F.struct(
        index.cast("int").alias("place"), value.cast("double").alias("value")
    )


def with_sparse_features(df: DataFrame, entries: Column, width: int) -> DataFrame:
    """Materialize ``df`` with a sparse ``features`` vector. ``entries`` must be sorted by index.

    Spark SQL cannot construct vectors, so this writes an equivalent struct to Parquet and reads it
    back as ``VectorUDT``.
    """
    vector_struct = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width).alias("size"),
        entries["place"].alias("indices"),
        entries["value"].alias("values"),
    )
    path = new_scratch_path(df.sparkSession, "vectors")
    df.withColumn("features", vector_struct).write.parquet(path)
    return df.sparkSession.read.schema(
        df.schema[:].add("features", VectorUDT())
    ).parquet(path)
