"""Storage for intermediate results that survives executor loss.

Everything is written under the shared directory set by ``spark.checkpoint.dir``. The setting is
optional only in local mode, which falls back to a temporary directory removed at process exit.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint dir if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or checkpoint_dir
        or _create_local_dir(sc.master)
    )
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _create_local_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyard-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{ensure_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage. Best when later steps read every column."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet so later steps get column pruning and accurate size stats."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
