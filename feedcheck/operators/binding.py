"""Binding delivered fields to layout columns: by header name, by position, or as slots.

All binding is per file but expressed once for the whole landing area: per-file name
indexes are computed on the (small) header table and joined to the lines, so each
data line is projected once without any per-file plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.operators.filechecks import LandedFiles
from feedcheck.tables import BILLING_COLUMNS


def _fields(d: DataFrame, name_expr) -> DataFrame:
    return d.select(
        "path",
        "line_no",
        F.posexplode("fields").alias("position", "value"),
        *[c for c in d.columns if c.startswith("_")],
    ).select(
        "path",
        "line_no",
        F.col("position").cast("int").alias("position"),
        name_expr.alias("column_name"),
        "value",
    )


def scan_delimited(landed: LandedFiles) -> DataFrame:
    """Fields of header-first files, named by each file's own header (NULL beyond it).

    Files failing the extension check are not read.
    """
    ok = landed.extension_ok().filter("extension_ok").select("path")
    hdr = landed.headers().join(ok, "path", "left_semi").select("path", F.col("header").alias("_header"))
    d = landed.data_lines(True).join(landed.per_file(hdr), "path")
    return _fields(d, F.get(F.col("_header"), F.col("position")))


def scan_headerless(landed: LandedFiles) -> DataFrame:
    """Fields of headerless files, named from the layout's column list (NULL beyond it)."""
    d = landed.data_lines(False).withColumnRenamed("header_columns", "_cols")
    return _fields(d, F.get(F.col("_cols"), F.col("position")))


def apply_business_names(landed: LandedFiles) -> DataFrame:
    """Fields of headerless files named by layout position; extra slots keep ``_c<pos>``."""
    d = landed.data_lines(False).withColumnRenamed("header_columns", "_cols")
    slot = F.concat(F.lit("_c"), F.col("position").cast("string"))
    return _fields(d, F.coalesce(F.get(F.col("_cols"), F.col("position")), slot))


def rename_by_position(landed: LandedFiles) -> DataFrame:
    """Fields of headerless files: layout names when the file's first non-blank line has
    exactly the layout's width, else ``_c<pos>`` for the whole file."""
    d = landed.data_lines(False)
    first = d.groupBy("path").agg(F.min_by("n_fields", "line_no").alias("_first_width"))
    d = d.join(landed.per_file(first), "path").withColumn(
        "_use", F.col("_first_width") == F.size("header_columns")
    )
    d = d.withColumnRenamed("header_columns", "_cols")
    slot = F.concat(F.lit("_c"), F.col("position").cast("string"))
    named = F.coalesce(F.get(F.col("_cols"), F.col("position")), slot)
    return _fields(d, F.when(F.col("_use"), named).otherwise(slot))


def conform_by_name(landed: LandedFiles, columns: tuple[str, ...] = BILLING_COLUMNS) -> DataFrame:
    """One row per data line of header-first files with the billing columns bound by
    header name, in any order; unknown and extra fields are dropped."""
    idx = landed.headers().select(
        "path", *[F.array_position("header", c).cast("int").alias(f"_i_{c}") for c in columns]
    )
    d = landed.data_lines(True).join(landed.per_file(idx), "path")
    bound = [
        F.when(F.col(f"_i_{c}") > 0, F.get(F.col("fields"), F.col(f"_i_{c}") - 1)).alias(c) for c in columns
    ]
    return d.select("path", F.col("line_no").cast("long").alias("line_no"), *bound)


def positional_rows(landed: LandedFiles, columns: tuple[str, ...] = BILLING_COLUMNS) -> DataFrame:
    """Data lines of headerless files as billing rows, fields bound by layout position."""
    d = landed.data_lines(False)
    bound = [
        F.when(
            F.array_position("header_columns", c) > 0,
            F.get(F.col("fields"), (F.array_position("header_columns", c) - 1).cast("int")),
        ).alias(c)
        for c in columns
    ]
    return d.select("path", F.col("line_no").cast("long").alias("line_no"), *bound)
