"""File-table writers: findings under a run id, snapshots, and plain appends."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_run_partition(df: DataFrame, base: str, run_id: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``base/run_id=<run_id>``, replacing only that partition.

    Writing the partition's own folder (not a dynamic overwrite of ``base``) also
    replaces it when ``df`` is empty, so a rerun never leaves old rows behind.
    """
    target = f"{base.rstrip('/')}/run_id={run_id}"
    df.write.mode("overwrite").format(fmt).save(target)
    return target


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the table at ``path`` with ``df``; the new schema may add columns."""
    df.write.mode("overwrite").format(fmt).option("overwriteSchema", "true").save(path)
    return path


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    df.write.mode("append").format(fmt).save(path)
    return path
