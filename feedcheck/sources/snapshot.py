"""Feed snapshots: the cleaned rows of the latest loaded file, kept as a file table.

Writes overwrite the snapshot and may add columns; reads merge the schemas of all
parts, so parts written before a column existed read it as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.operators.projections import empty_to_null
from feedcheck.sinks.files import overwrite_table
from feedcheck.tables import BILLING_COLUMNS


def file_snapshot_rows(billing: DataFrame, latest_by_path: DataFrame, path: str) -> DataFrame:
    """One file's distinct lines, '' as NULL, with ``source_file`` (its stored name)."""
    rows = billing.filter(F.col("path") == F.lit(path)).distinct()
    names = latest_by_path.filter(F.col("path") == F.lit(path)).select(
        "path", F.col("stored_name").alias("source_file")
    )
    cleaned = empty_to_null(rows.select("path", *BILLING_COLUMNS))
    return cleaned.join(F.broadcast(names), "path", "left")


def write_file_snapshot(
    billing: DataFrame, latest_by_path: DataFrame, path: str, target: str, fmt: str = "parquet"
) -> str:
    """Overwrite the snapshot at ``target`` with one file's cleaned rows."""
    return overwrite_table(file_snapshot_rows(billing, latest_by_path, path), target, fmt)


def read_snapshot(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read a snapshot folder, merging the columns of parts written at different times."""
    return spark.read.format(fmt).option("mergeSchema", "true").load(target)
