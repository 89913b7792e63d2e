"""Profiles of findings and field lengths, for tuning rules and limits.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``); both merge partial sketches, so
memory per task is bounded whatever the group sizes. The frequent-value report uses
exact partial-aggregated counts and a map-side top-k window, which meets any error
bound a sketch would and is still a bounded-memory streaming aggregation per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.functions import rules as R
from feedcheck.functions.rules import is_missing
from feedcheck.runtime import broadcast_if_small
from feedcheck.tables import BILLING_COLUMNS

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_VALUES = 10
LENGTH_COLUMNS = ("segment", "description", "city", "tax_id")


def approx_distinct_bad_values(findings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (column_name, code): estimated distinct non-null values and exact finding count."""
    return findings.groupBy("column_name", "code").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("distinct_values"),
        F.count(F.lit(1)).alias("n_findings"),
    )


def approx_top_bad_values(findings: DataFrame, k: int = TOP_VALUES) -> DataFrame:
    """Per column_name, the ``k`` most frequent non-null failing values with their counts."""
    counts = (
        findings.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("est_count").desc(), F.col("value"))
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .select("column_name", "value", "est_count")
    )


def approx_length_quantiles(
    billing: DataFrame, columns: tuple[str, ...] = LENGTH_COLUMNS, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per text column: n, approximate p50/p95/p99 and the exact maximum of the character
    lengths of non-missing values over distinct lines."""
    # Lengths are taken before copies of a line are dropped, so no text is shuffled.
    lengths = [F.when(~is_missing(F.col(c)), F.char_length(F.col(c))).alias(c) for c in columns]
    lines = billing.select("path", "line_no", *lengths).distinct()
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("len")) for c in columns])
    stacked = lines.select(F.inline(fields))
    stats = stacked.filter(F.col("len").isNotNull()).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("len", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        F.max("len").cast("int").alias("max_len"),
    )
    return stats.select(
        "column_name",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p95"),
        F.col("_q")[2].cast("int").alias("p99"),
        "max_len",
    )


def profile_feed_columns(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per feed and billing column: lines, missing values, how many values read as which type,
    different values and the longest.

    ``lines`` holds distinct lines, ``files`` one row per path with its client and file_type.
    Equal values are counted first, so each is parsed once and a value on most lines is
    combined before it is shuffled.
    """
    feed = ["client", "file_type"]
    tagged = lines.join(broadcast_if_small(files.select("path", *feed)), "path")
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in BILLING_COLUMNS])
    values = tagged.select(*feed, F.inline(fields)).groupBy(*feed, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    present = ~is_missing(value)

    def lines_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0))).cast("long")

    return values.groupBy(*feed, "column_name").agg(
        F.sum("n").cast("long").alias("n_lines"),
        lines_where(~present).alias("n_missing"),
        lines_where(present & R.integer_code(value).isNull()).alias("n_integer"),
        lines_where(present & R.decimal_code(value).isNull()).alias("n_decimal"),
        lines_where(present & R.parse_date(value, R.DAY_FIRST).isNotNull()).alias("n_date"),
        lines_where(present & R.parse_date(value, R.DATE_TIME).isNotNull()).alias("n_timestamp"),
        F.count_if(present).alias("n_distinct"),
        F.max(F.when(present, F.char_length(value))).cast("int").alias("max_length"),
    )


# Reference SQL (DuckDB) for the counts that need no type rule, used as a test oracle.
FEED_COLUMN_COUNTS_SQL = f"""
WITH q AS (
  SELECT container || '/' || folder || '/' || stored_name AS path, arg_max(client, queue_id) AS client,
         arg_max(file_type, queue_id) AS file_type
  FROM import_queue GROUP BY 1
), l AS (SELECT DISTINCT * FROM billing_records),
u AS ({" UNION ALL ".join(f"SELECT path, '{c}' AS column_name, {c} AS value FROM l" for c in BILLING_COLUMNS)})
SELECT client, file_type, column_name, count(*) AS n_lines, count(*) FILTER (WHERE coalesce(value, '') = '') AS n_missing,
       count(DISTINCT nullif(value, '')) AS n_distinct, CAST(max(length(nullif(value, ''))) AS INTEGER) AS max_length
FROM u JOIN q ON u.path = q.path GROUP BY client, file_type, column_name
"""


_WHOLE = "-?(?:0|[1-9][0-9]*)"
# Narrowest first; every value fits the last.
TYPES = ("integer", "decimal", "date", "timestamp", "text")


def fits_types(value: Column) -> list[Column]:
    """Whether a text reads as each of TYPES, exactly as written (``007`` is text)."""
    integer = value.rlike(rf"\A{_WHOLE}\z") & value.try_cast("bigint").isNotNull()
    decimal = value.rlike(rf"\A(?:{_WHOLE}|-?[1-9][0-9]{{0,2}}(?:\.[0-9]{{3}})+)(?:,[0-9]+)?\z")
    dates = [R.parse_date(value, fmt).isNotNull() for fmt in (R.DAY_FIRST, R.DATE_TIME)]
    return [integer, decimal, *dates, F.lit(True)]


def infer_types(fields: DataFrame, min_percent: int = 95) -> DataFrame:
    """The narrowest type of every column of every file, from one aggregation of its fields.

    ``fields`` has path, position, column_name and value. Per type the fitting values are
    counted, and such counts merge in any order, so no column is read by one task. ``type`` fits
    all non-empty values, ``likely_type`` at least ``min_percent`` of them; ``n_misfits`` are the
    others. Columns without values have no type.
    """
    filled = ~is_missing(F.col("value"))
    counts = fields.groupBy("path", "position", "column_name").agg(
        F.count_if(filled).alias("n_values"),
        *[F.count_if(filled & fits).alias(name) for name, fits in zip(TYPES, fits_types(F.col("value")), strict=True)],
    )

    def first(needed: Column, result: Callable[[str], Column]) -> Column:
        found = [F.when((F.col("n_values") > 0) & (F.col(t) * 100 >= needed), result(t)) for t in TYPES]
        return F.coalesce(*found)

    most = F.col("n_values") * min_percent
    return counts.select(
        "path", "position", "column_name", "n_values",
        first(F.col("n_values") * 100, F.lit).alias("type"),
        first(most, F.lit).alias("likely_type"),
        F.coalesce(first(most, lambda t: F.col("n_values") - F.col(t)), F.lit(0)).cast("long").alias("n_misfits"),
    )
