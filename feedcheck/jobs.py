"""Job entry points: each reads the tables of one folder and returns a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<folder>/<name>.parquet``, and applies the library's default parameters. Jobs that
write (snapshots, findings, loads, streams) write under ``runtime.run_dir``, a fresh
folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.context import FeedContext
from feedcheck.operators import binding, catalog, filechecks, history, keys, profiling, projections, queue, reports, validation
from feedcheck.operators import rules as single
from feedcheck.runtime import broadcast_if_small, materialize, run_dir
from feedcheck.tables import BILLING_COLUMNS, Tables

DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)


# Catalogue and queue -------------------------------------------------------------


def resolve_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return FeedContext(spark, folder).resolved_layouts


def resolve_rules(spark: SparkSession, folder: str) -> DataFrame:
    return FeedContext(spark, folder).resolved_rules


def resolve_feeds(spark: SparkSession, folder: str) -> DataFrame:
    c = FeedContext(spark, folder)
    return catalog.resolve_feeds(c.resolved_layouts, c.resolved_rules, c.t.load_specs)


def check_rule_catalog(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.check_rule_catalog(t.layout_rules, t.rule_defs, t.layouts)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    return queue.pending_files(Tables(spark, folder).import_queue)


def latest_pending_files(spark: SparkSession, folder: str) -> DataFrame:
    return queue.latest_pending_files(Tables(spark, folder).import_queue)


def file_status(spark: SparkSession, folder: str) -> DataFrame:
    return queue.file_status(Tables(spark, folder).import_queue)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return queue.redelivered_files(Tables(spark, folder).import_queue)


def queue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return queue.queue_backlog(Tables(spark, folder).import_queue)


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.load_history(t.load_results, t.status_events)


def repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose rows several runs appended to a target table, and how many rows are surplus."""
    t = Tables(spark, folder)
    return history.repeated_loads(t.load_results, t.status_events)


def findings_delta(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.findings_delta(t.status_events, t.run_findings)


# Single rules over billing rows ------------------------------------------------------


def rule_required(spark: SparkSession, folder: str) -> DataFrame:
    return single.rule_required(Tables(spark, folder).billing_records)


def rule_integer(spark: SparkSession, folder: str) -> DataFrame:
    return single.rule_integer(Tables(spark, folder).billing_records)


def rule_decimal(spark: SparkSession, folder: str) -> DataFrame:
    return single.rule_decimal(Tables(spark, folder).billing_records)


def rule_date(spark: SparkSession, folder: str) -> DataFrame:
    return single.rule_date(Tables(spark, folder).billing_records)


def rule_max_length(spark: SparkSession, folder: str) -> DataFrame:
    return single.rule_max_length(Tables(spark, folder).billing_records)


def rule_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    return single.rule_allowed_values(Tables(spark, folder).billing_records)


def rule_tax_id(spark: SparkSession, folder: str) -> DataFrame:
    return single.rule_tax_id(Tables(spark, folder).billing_records)


def union_findings(spark: SparkSession, folder: str) -> DataFrame:
    return single.union_findings(Tables(spark, folder).billing_records)


# Catalogue-driven validation and its reports -----------------------------------------


def validate(spark: SparkSession, folder: str) -> DataFrame:
    return FeedContext(spark, folder).findings


def rule_rows_with_files(spark: SparkSession, folder: str) -> DataFrame:
    """How much each catalogue rule is used and finds, to spot dead and noisy rules."""
    c = FeedContext(spark, folder)
    lines = c.lines.select("path", "line_no", *BILLING_COLUMNS)
    return validation.rule_usage(lines, c.file_map, c.t.layout_rules, c.t.rule_defs)


def group_findings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_findings(FeedContext(spark, folder).kept_findings)


def rule_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rule_summary(FeedContext(spark, folder).findings)


def sample_findings(spark: SparkSession, folder: str) -> DataFrame:
    return FeedContext(spark, folder).samples


def file_report(spark: SparkSession, folder: str) -> DataFrame:
    c = FeedContext(spark, folder)
    return reports.file_report(c.billing_files, c.summary, c.samples)


def findings_by_feed_day(spark: SparkSession, folder: str) -> DataFrame:
    c = FeedContext(spark, folder)
    return reports.findings_by_feed_day(c.findings, c.file_map)


def _flagged(c: FeedContext, findings: DataFrame, *extra: str) -> DataFrame:
    lines = c.billing.select("path", "line_no", *extra).distinct()
    return reports.line_flags(lines, findings)


def customer_findings(spark: SparkSession, folder: str) -> DataFrame:
    c = FeedContext(spark, folder)
    return reports.customer_findings(_flagged(c, c.findings, "customer_code"))


def feed_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    c = FeedContext(spark, folder)
    files = c.billing_files
    flagged = _flagged(c, c.kept_findings).join(broadcast_if_small(files.select("path")), "path", "left_semi")
    dups = keys.duplicate_keys(c.billing.join(broadcast_if_small(files.select("path")), "path", "left_semi"))
    return reports.feed_quality_scorecard(flagged, c.kept_findings, dups, files)


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split the lines of all files with a layout into a clean and a quarantine table."""
    c = FeedContext(spark, folder)
    lines = c.lines.select("path", "line_no", *BILLING_COLUMNS).join(broadcast_if_small(c.file_map.select("path")), "path", "left_semi")
    return reports.quarantine_lines(lines, c.kept_findings, run_dir(spark, "split-lines"))


# Keys --------------------------------------------------------------------------------


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return keys.duplicate_keys(Tables(spark, folder).billing_records)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return keys.duplicate_rows(Tables(spark, folder).billing_records)


def cross_file_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    c = FeedContext(spark, folder)
    return keys.cross_file_duplicate_keys(c.billing, c.file_map)


# Projections -------------------------------------------------------------------------


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return projections.empty_to_null(Tables(spark, folder).billing_records)


def normalize_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return projections.normalize_timestamp(Tables(spark, folder).billing_records)


def add_audit_columns(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    c = FeedContext(spark, folder)
    lines = c.lines.select("path", "line_no", *BILLING_COLUMNS)
    return projections.add_audit_columns(lines, c.latest_by_path, run_ts)


def sql_transform(spark: SparkSession, folder: str) -> DataFrame:
    c = FeedContext(spark, folder)
    lines = c.lines.select("path", "line_no", *BILLING_COLUMNS)
    return projections.sql_transform(spark, lines, c.latest_by_path, c.t.load_specs)


def enforce_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    c = FeedContext(spark, folder)
    files = c.latest_by_path.join(c.billing.select("path").distinct(), "path", "left_semi")
    return projections.enforce_required_columns(c.lines, files, c.t.load_specs)


# Delivered text files ----------------------------------------------------------------


def scan_numbered(spark: SparkSession, folder: str) -> DataFrame:
    return filechecks.scan_numbered(Tables(spark, folder).file_lines)


def file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    return filechecks.file_line_stats(Tables(spark, folder).file_lines)


def group_files_by_header(spark: SparkSession, folder: str) -> DataFrame:
    return filechecks.group_files_by_header(Tables(spark, folder).file_lines)


def check_extension(spark: SparkSession, folder: str) -> DataFrame:
    return filechecks.check_extension(FeedContext(spark, folder).landed)


def check_encoding(spark: SparkSession, folder: str) -> DataFrame:
    return filechecks.check_encoding(FeedContext(spark, folder).landed)


def check_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    return filechecks.check_missing_columns(FeedContext(spark, folder).landed)


def check_column_count(spark: SparkSession, folder: str) -> DataFrame:
    return filechecks.check_column_count(FeedContext(spark, folder).landed)


def check_key_columns(spark: SparkSession, folder: str) -> DataFrame:
    return filechecks.check_key_columns(FeedContext(spark, folder).landed)


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    return binding.scan_delimited(FeedContext(spark, folder).landed)


def infer_file_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type of every named column of every delivered text file, to draft rules from."""
    fields = binding.scan_delimited(FeedContext(spark, folder).landed)
    return profiling.infer_types(fields.filter(F.col("column_name").isNotNull()))


def scan_headerless(spark: SparkSession, folder: str) -> DataFrame:
    return binding.scan_headerless(FeedContext(spark, folder).landed)


def conform_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return binding.conform_by_name(FeedContext(spark, folder).landed)


def rename_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return binding.rename_by_position(FeedContext(spark, folder).landed)


def apply_business_names(spark: SparkSession, folder: str) -> DataFrame:
    return binding.apply_business_names(FeedContext(spark, folder).landed)


# Profiles ----------------------------------------------------------------------------


def approx_distinct_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_bad_values(single.union_findings(Tables(spark, folder).billing_records))


def approx_top_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_top_bad_values(single.union_findings(Tables(spark, folder).billing_records))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_length_quantiles(Tables(spark, folder).billing_records)


def profile_feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    c = FeedContext(spark, folder)
    return profiling.profile_feed_columns(c.lines.select("path", "line_no", *BILLING_COLUMNS), c.latest_by_path)


# Batches, loads and writes -----------------------------------------------------------

DEFAULT_RUN_ID = "run-1"


def _batch(spark: SparkSession, folder: str, name: str, kind: type | None = None):
    from feedcheck.plans.batch import BatchConfig, FeedBatch

    cfg = BatchConfig(out_dir=run_dir(spark, name), run_id=DEFAULT_RUN_ID, run_ts=DEFAULT_RUN_TS, pipeline=name)
    return (kind or FeedBatch)(FeedContext(spark, folder), cfg)


def validate_feeds(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder, "validate_feeds")
    return b.validate(b.selected())


def load_feeds(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder, "load_feeds")
    sel = b.selected()
    return b.load(b.validate(sel), sel)


def run_feed_batch(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder, "run_feed_batch").run()


def write_findings(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    from feedcheck.plans.batch import write_findings as write

    return write(FeedContext(spark, folder), run_dir(spark, "findings"), run_id)


def merge_into_target(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every billing file into the per-feed target, twice: the second merge of the
    same files must leave the target unchanged."""
    c = FeedContext(spark, folder)
    base = run_dir(spark, "merge")
    source = keys.merge_source(c.billing, c.file_map)
    keys.upsert(spark, source, f"{base}/target", f"{base}/staging-1")
    out = keys.upsert(spark, source, f"{base}/target", f"{base}/staging-2")
    return out.select(*keys.MERGE_KEY, "path", "line_no", *keys.MERGE_VALUES)


def write_snapshot(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Snapshot one file (default: the smallest billing path), twice, and read it back."""
    from feedcheck.sources import snapshot

    c = FeedContext(spark, folder)
    if path is None:
        path = c.billing.select(F.min("path")).first()[0]
    target = run_dir(spark, "snapshot")
    for _ in range(2):
        snapshot.write_file_snapshot(c.billing, c.latest_by_path, path, target)
    return snapshot.read_snapshot(spark, target)


def validate_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    from feedcheck.plans import landed

    c = FeedContext(spark, folder)
    return landed.validate_landed_files(c.landed, c.rule_rows)


def landed_file_report(spark: SparkSession, folder: str) -> DataFrame:
    from feedcheck.plans import landed

    c = FeedContext(spark, folder)
    return landed.landed_file_report(c.landed, materialize(landed.validate_landed_files(c.landed, c.rule_rows), "landed-findings"))


def run_landed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One batch from raw delivered text files to loaded tables."""
    from feedcheck.plans.batch import LandedBatch

    return _batch(spark, folder, "run_landed_batch", LandedBatch).run()


def check_delivery_structure(spark: SparkSession, folder: str) -> DataFrame:
    from feedcheck.plans import landed

    c = FeedContext(spark, folder)
    return landed.check_delivery_structure(c.landed, c.t.import_queue, c.resolved_layouts)
