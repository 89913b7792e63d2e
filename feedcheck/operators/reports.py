"""Reports derived from findings: grouped values, rule counts, samples and file reports.

Line lists are bounded before they are collected: the smallest ``max_lines`` line
numbers of a group are picked with a ranked window whose limit Spark applies on the map
side (a partial per-partition top-k before the shuffle), while the true count comes
from a separate partial aggregation. A value that fills a whole column therefore never
gathers all its lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.functions.rules import date_rule_name
from feedcheck.runtime import broadcast_if_small, materialize

GROUP_KEY = ("path", "column_name", "code", "value")
MAX_LINES = 100
SAMPLES_PER_RULE = 5
CELL_LIMIT = 50


def _null_safe_join(left: DataFrame, right: DataFrame, cols, how: str = "inner") -> DataFrame:
    cond = [left[c].eqNullSafe(right[c]) for c in cols]
    j = left.join(right, cond, how)
    return j.select(
        *[left[c] for c in cols],
        *[left[c] for c in left.columns if c not in cols],
        *[right[c] for c in right.columns if c not in cols],
    )


def group_findings(findings: DataFrame, max_lines: int = MAX_LINES) -> DataFrame:
    """One row per (path, column_name, code, value): n_lines, the smallest ``max_lines``
    line numbers joined by ', ', and first_line."""
    k = list(GROUP_KEY)
    counts = findings.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line")
    )
    w = Window.partitionBy(*k).orderBy("line_no")
    top = (
        findings.select(*k, "line_no")
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= max_lines)
        .groupBy(*k)
        .agg(F.array_sort(F.collect_list("line_no")).alias("_lines"))
    )
    j = _null_safe_join(counts, top, k)
    return j.select(
        *k,
        "n_lines",
        F.array_join(F.transform("_lines", lambda x: x.cast("string")), ", ").alias("lines"),
        "first_line",
    )


def rule_summary(findings: DataFrame) -> DataFrame:
    """Violating-line count per (path, column_name, rule); date codes count as DATE."""
    return findings.groupBy("path", "column_name", date_rule_name(F.col("code")).alias("rule")).agg(
        F.count(F.lit(1)).alias("n_findings")
    )


def _cut(c, limit: int = CELL_LIMIT):
    return F.when(F.char_length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit("..."))).otherwise(c)


def sample_findings(grouped: DataFrame, per_rule: int = SAMPLES_PER_RULE) -> DataFrame:
    """At most ``per_rule`` grouped rows per (path, column_name, code), smallest first_line
    first, with value and lines cut to 50 characters plus '...'."""
    w = Window.partitionBy("path", "column_name", "code").orderBy("first_line")
    top = grouped.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= per_rule)
    return top.select(
        "path",
        "column_name",
        "code",
        _cut(F.col("value")).alias("value"),
        _cut(F.col("lines")).alias("lines"),
        "n_lines",
        "first_line",
    )


def file_report(files: DataFrame, summary: DataFrame, samples: DataFrame) -> DataFrame:
    """Per validated file: one row per rule_summary row with its samples, or a single
    passing row (NULL column and rule, 0 findings, no samples) for a clean file.

    ``files`` holds one ``path`` per validated file.
    """
    samp = (
        samples.withColumn("rule", date_rule_name(F.col("code")))
        .groupBy("path", "column_name", "rule")
        .agg(F.sort_array(F.collect_list(F.struct("first_line", "code", "value", "lines"))).alias("_s"))
        .toDF("_path", "_column", "_rule", "_s")
    )
    # Findings about a whole file have no column.
    same = (F.col("path") == F.col("_path")) & F.col("column_name").eqNullSafe(F.col("_column")) & (F.col("rule") == F.col("_rule"))
    sample_t = "array<struct<code:string,value:string,lines:string>>"
    found = summary.join(samp, same, "left").select(
        "path",
        "column_name",
        "rule",
        "n_findings",
        F.coalesce(
            F.transform(
                "_s",
                lambda s: F.struct(s["code"].alias("code"), s["value"].alias("value"), s["lines"].alias("lines")),
            ),
            F.array().cast(sample_t),
        ).alias("samples"),
        F.lit(False).alias("passed"),
    )
    clean = files.select("path").distinct().join(summary.select("path").distinct(), "path", "left_anti")
    passing = clean.select(
        "path",
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(0).cast("long").alias("n_findings"),
        F.array().cast(sample_t).alias("samples"),
        F.lit(True).alias("passed"),
    )
    return found.unionByName(passing)


def unix_day(ts_col) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(86_400_000_000)).cast("int"))


def findings_by_feed_day(findings: DataFrame, files: DataFrame) -> DataFrame:
    """Findings per (client, file_type, UTC landing day, code) with distinct files."""
    f = findings.join(
        broadcast_if_small(files.select("path", "client", "file_type", unix_day(F.col("landed_ts")).alias("landing_day"))),
        "path",
    )
    per_file = f.groupBy("client", "file_type", "landing_day", "code", "path").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_file.groupBy("client", "file_type", "landing_day", "code").agg(
        F.sum("_n").cast("long").alias("n_findings"), F.count(F.lit(1)).alias("n_files")
    )


def line_flags(lines: DataFrame, findings: DataFrame) -> DataFrame:
    """Distinct lines (path, line_no, extra columns) with ``bad``: any finding on the line."""
    bad = findings.select("path", "line_no").distinct().withColumn("bad", F.lit(True))
    return lines.join(bad, ["path", "line_no"], "left").withColumn("bad", F.coalesce("bad", F.lit(False)))


def quarantine_lines(lines: DataFrame, findings: DataFrame, folder: str) -> DataFrame:
    """Write lines without findings to ``<folder>/clean`` and the others, with their reasons
    ``(column_name, code)``, to ``<folder>/quarantine``; returns the latter.

    Both tables are replaced, so running it again leaves the same rows.
    """
    line = ["path", "line_no"]
    reasons = findings.groupBy(*line).agg(F.sort_array(F.collect_list(F.struct("column_name", "code"))).alias("reasons"))
    judged = materialize(lines.join(reasons, line, "left"), "judged-lines")
    judged.where("reasons IS NULL").drop("reasons").write.mode("overwrite").parquet(f"{folder}/clean")
    judged.where("reasons IS NOT NULL").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return lines.sparkSession.read.parquet(f"{folder}/quarantine")


def customer_findings(flagged: DataFrame) -> DataFrame:
    """Per customer_code as delivered: lines, lines with findings and distinct files.

    Counts are first taken per (customer_code, path) with partial aggregation, so a
    customer holding a large share of all lines is combined on the map side.
    """
    per_file = flagged.groupBy("customer_code", "path").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("bad").alias("_b")
    )
    return per_file.groupBy("customer_code").agg(
        F.sum("_n").cast("long").alias("n_lines"),
        F.sum("_b").cast("long").alias("bad_lines"),
        F.count(F.lit(1)).alias("n_files"),
    )


def feed_quality_scorecard(
    flagged: DataFrame, findings: DataFrame, dup_keys: DataFrame, files: DataFrame
) -> DataFrame:
    """Per feed: files, lines, lines with findings and their share, repeated keys and the
    column with the most findings (ties to the alphabetically first)."""
    feed = broadcast_if_small(files.select("path", "client", "file_type"))
    lines = (
        flagged.join(feed, "path")
        .groupBy("client", "file_type", "path")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("bad").alias("_b"))
        .groupBy("client", "file_type")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("_n").cast("long").alias("n_lines"),
            F.sum("_b").cast("long").alias("bad_lines"),
        )
    )
    by_col = (
        findings.join(feed, "path")
        .groupBy("client", "file_type", "column_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("client", "file_type")
        .agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("column_name"))).alias("_w"))
    )
    dups = (
        dup_keys.join(feed, "path")
        .groupBy("client", "file_type")
        .agg(F.count(F.lit(1)).alias("repeated_keys"))
    )
    out = lines.join(by_col, ["client", "file_type"], "left").join(dups, ["client", "file_type"], "left")
    return out.select(
        "client",
        "file_type",
        "n_files",
        "n_lines",
        "bad_lines",
        (F.col("bad_lines") / F.col("n_lines")).cast("double").alias("bad_share"),
        F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
        F.col("_w.column_name").alias("worst_column"),
    )


# Reference SQL (DuckDB) over a findings table registered as ``findings``, used as test
# oracles for the grouped and sampled reports.

GROUP_FINDINGS_FROM_FINDINGS_SQL = r"""
WITH x AS (
  SELECT path, column_name, code, value, line_no,
         row_number() OVER (PARTITION BY path, column_name, code, value ORDER BY line_no) AS rn
  FROM findings
)
SELECT path, column_name, code, value, count(*) AS n_lines,
       string_agg(CASE WHEN rn <= 100 THEN CAST(line_no AS VARCHAR) END, ', ' ORDER BY line_no) AS lines,
       min(line_no) AS first_line
FROM x GROUP BY path, column_name, code, value
"""

SAMPLE_FINDINGS_FROM_FINDINGS_SQL = f"""
WITH g AS ({GROUP_FINDINGS_FROM_FINDINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY path, column_name, code ORDER BY first_line) AS k FROM g)
SELECT path, column_name, code,
       CASE WHEN length(value) > 50 THEN substr(value, 1, 50) || '...' ELSE value END AS value,
       CASE WHEN length(lines) > 50 THEN substr(lines, 1, 50) || '...' ELSE lines END AS lines,
       n_lines, first_line
FROM r WHERE k <= 5
"""

RULE_SUMMARY_FROM_FINDINGS_SQL = r"""
SELECT path, column_name,
       CASE WHEN code IN ('BAD_DATE', 'DATE_TOO_OLD', 'DATE_IN_FUTURE') THEN 'DATE' ELSE code END AS rule,
       count(*) AS n_findings
FROM findings GROUP BY ALL
"""
