"""Raw delivered text files checked end to end: structure first, then row rules.

Everything is one plan over the whole landing area: file-level findings come from
per-file aggregates, data lines are bound to billing columns by header name (or by
layout position for headerless files), and the same compiled rule projection as the
row validation runs over them. A file with a bad extension stops after that finding;
an encoding mismatch is reported and reading goes on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.functions import rules as R
from feedcheck.functions.registry import RuleRegistry
from feedcheck.operators import binding, catalog, filechecks, keys, queue, reports, validation
from feedcheck.operators.filechecks import LandedFiles
from feedcheck.runtime import materialize
from feedcheck.tables import BILLING_COLUMNS, FINDINGS_COLUMNS

DUPLICATE_KEY = "DUPLICATE_KEY"


def _file_finding(df: DataFrame, code: str, value=None, column=None, line=None) -> DataFrame:
    return df.select(
        "path",
        (line if line is not None else F.lit(None)).cast("long").alias("line_no"),
        (column if column is not None else F.lit(None)).cast("string").alias("column_name"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
        F.lit(code).alias("code") if isinstance(code, str) else code.alias("code"),
    )


def delivered_columns(landed: LandedFiles) -> DataFrame:
    """``path`` and ``_present``, the columns each file with the right extension delivers."""
    ok = landed.extension_ok().filter("extension_ok").select("path")
    named = landed.headers().select("path", F.col("header").alias("_present"))
    by_layout = landed.delivered.filter(~F.col("has_header")).select("path", F.col("header_columns").alias("_present"))
    return landed.per_file(named.unionByName(by_layout).join(ok, "path", "left_semi"))


def bound_rows(landed: LandedFiles) -> DataFrame:
    """Data lines of the files with the right extension as billing rows, with ``_present``:
    bound by header name, or by layout position in files without a header."""
    rows = binding.conform_by_name(landed).unionByName(binding.positional_rows(landed))
    return rows.join(delivered_columns(landed), "path")


def repeated_keys(landed: LandedFiles, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The key lines of ``bound_rows`` and the keys repeated in them, for files that deliver
    all key columns of their layout."""
    whole = landed.delivered.join(delivered_columns(landed), "path").filter(
        F.size(F.array_except("key_columns", "_present")) == 0
    )
    key_lines = keys.layout_key_lines(rows, whole, landed.per_file)
    return key_lines, keys.repeated_layout_keys(key_lines)


def validate_landed_files(
    landed: LandedFiles,
    rule_rows: list[dict],
    registry: RuleRegistry | None = None,
    as_of: dt.date = R.DEFAULT_AS_OF,
) -> DataFrame:
    """Findings of raw files: BAD_EXTENSION, BAD_ENCODING, MISSING_COLUMN,
    MISSING_KEY_COLUMN, BAD_COLUMN_COUNT, RAGGED_ROW, then the layout's row rules on
    the bound data lines (rules on columns a file lacks are skipped)."""
    ext = landed.extension_ok()
    bad_ext = ext.filter(~F.col("extension_ok"))
    good = landed.per_file(ext.filter("extension_ok").select("path"))

    parts = [_file_finding(bad_ext, filechecks.BAD_EXTENSION, value=F.col("value"))]
    enc = filechecks.check_encoding(landed).filter(~F.col("ok")).join(good, "path", "left_semi")
    parts.append(_file_finding(enc, filechecks.BAD_ENCODING, value=F.col("detected")))
    for df in (filechecks.check_missing_columns(landed), filechecks.check_key_columns(landed)):
        parts.append(_file_finding(df.join(good, "path", "left_semi"), F.col("code"), column=F.col("column_name")))
    cc = filechecks.check_column_count(landed).join(good, "path", "left_semi")
    parts.append(_file_finding(cc, F.col("code"), value=F.col("n_fields").cast("string"), line=F.col("line_no")))

    rows = bound_rows(landed)
    row_findings = validation.validate_rows(
        rows, landed.files, rule_rows, registry=registry, as_of=as_of, present_col="_present", small_files=landed._small
    )
    parts.append(row_findings)
    out = validation.stack_findings(*parts)
    return out.distinct().select(*FINDINGS_COLUMNS)


def check_delivery_structure(
    landed: LandedFiles,
    import_queue: DataFrame,
    resolved_layouts: DataFrame,
    file_type: str = queue.DEFAULT_FILE_TYPE,
) -> DataFrame:
    """Per pending queue row (NEW or QUEUED, of ``file_type``) with lines and a layout:
    extension and encoding verdicts, missing columns and key columns in layout order,
    and the repeated-key count over the name-bound rows (NULL when a key column is
    missing or the extension is bad)."""
    pend = import_queue.filter(
        F.col("status").isin(queue.NEW, queue.QUEUED) & (F.col("file_type") == F.lit(file_type))
    ).select("queue_id", queue.queue_path().alias("path"), "client", "file_type")
    cur = catalog.current_layouts(resolved_layouts).withColumnRenamed("client_name", "client")
    sel = pend.join(F.broadcast(cur), ["client", "file_type"]).join(
        landed.encodings.select("path", "detected"), "path"
    )
    sel = sel.join(landed.per_file(landed.first_lines), "path", "left")
    suffix_ok = F.lower(filechecks.suffix(F.col("path"))) == F.col("extension")
    hdr = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.when(
        F.col("has_header"), F.filter("header_columns", lambda c: ~F.array_contains(hdr, c))
    ).otherwise(F.array().cast("array<string>"))
    missing_keys = F.when(
        F.col("has_header"), F.filter("key_columns", lambda c: ~F.array_contains(hdr, c))
    ).otherwise(F.array().cast("array<string>"))
    base = sel.select(
        "queue_id",
        "path",
        "has_header",
        "key_columns",
        suffix_ok.alias("extension_ok"),
        ((F.col("detected") == F.col("encoding")) | (F.col("detected") == F.lit("ascii"))).alias("encoding_ok"),
        missing.alias("missing_columns"),
        missing_keys.alias("missing_key_columns"),
    )
    # Headers name the fields, so any of a path's own layouts that has one binds its lines.
    named = sel.filter("has_header").select(
        "path", "layout_id", "extension", "encoding", "has_header", "header_columns", "key_columns"
    ).dropDuplicates(["path"])
    rows = binding.conform_by_name(landed.with_layouts(named))
    key_lines = keys.layout_key_lines(rows, base.filter("has_header"), landed.per_file)
    counts = keys.repeated_layout_keys(key_lines).groupBy("path", "key_columns").agg(F.count(F.lit(1)).alias("_rk"))
    j = base.join(counts, ["path", "key_columns"], "left")
    known = F.size(F.array_except("key_columns", F.array(*[F.lit(c) for c in BILLING_COLUMNS]))) == 0
    repeated = F.when(
        F.col("extension_ok") & (F.size("missing_key_columns") == 0) & known, F.coalesce(F.when(F.col("has_header"), F.col("_rk")), F.lit(0))
    )
    return j.select(
        "queue_id",
        "path",
        "extension_ok",
        "encoding_ok",
        "missing_columns",
        "missing_key_columns",
        repeated.cast("long").alias("repeated_keys"),
    )


def landed_file_report(landed: LandedFiles, findings: DataFrame) -> DataFrame:
    """One report per delivered file: structure, row rules and repeated keys together.

    ``findings`` are those of ``validate_landed_files``. Repeated keys are reported as rule
    DUPLICATE_KEY, sampled like findings: the five keys that begin first, with their lines.
    """
    key_lines, repeated = repeated_keys(landed, bound_rows(landed))
    repeated = materialize(repeated, "repeated-keys")
    no_column, rule = F.lit(None).cast("string").alias("column_name"), F.lit(DUPLICATE_KEY)
    summary = reports.rule_summary(findings).unionByName(
        repeated.groupBy("path").agg(F.count(F.lit(1)).alias("n_findings")).select("path", no_column, rule.alias("rule"), "n_findings")
    )
    first = Window.partitionBy("path").orderBy("first_line")
    sampled = repeated.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") <= reports.SAMPLES_PER_RULE)
    # At most five keys a file, so as small as the file list; a hot key's lines stay where they are.
    lines = key_lines.join(landed.per_file(sampled.select("path", "key_values")), ["path", "key_values"])
    by_key = reports.group_findings(lines.select("path", no_column, rule.alias("code"), F.col("key_values").alias("value"), "line_no"))
    text = F.array_join("value", ", ", "")
    samples = reports.sample_findings(reports.group_findings(findings)).unionByName(
        reports.sample_findings(by_key.withColumn("value", text))
    )
    return reports.file_report(landed.delivered, summary, samples)
