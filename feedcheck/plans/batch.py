"""One batch of the billing pipeline: pick pending files, validate, report, load.

All files of a batch are validated by one plan (one scan of the rows, one shuffle of
the findings). Findings are written once under the run id and every report is derived
from the written table, so lineage stays short and nothing is computed twice. Should
the batch plan fail, files are retried one by one so that a bad file goes to ERROR
while the others continue. Status events make the batch restartable: finished files
(DONE or ERROR) are never selected again.

Findings never block a load: loading only looks at the load spec's required columns.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.context import FeedContext
from feedcheck.functions import rules as R
from feedcheck.operators import catalog, filechecks, keys, projections, queue, reports, validation
from feedcheck.plans import landed
from feedcheck.runtime import BROADCAST_MAX_ROWS, broadcast_if_small, materialize
from feedcheck.sinks.files import overwrite_table, path_exists, write_run_partition
from feedcheck.sinks.status import StatusLog
from feedcheck.tables import BILLING_COLUMNS

SUMMARY_COLUMNS = ("queue_id", "path", "layout_id", "n_lines", "n_findings", "bad_lines", "repeated_keys", "passed")
# Staging tables load into the table of the same name in this schema.
FINAL_SCHEMA = "dw"


@dataclasses.dataclass
class BatchConfig:
    out_dir: str
    run_id: str
    run_ts: dt.datetime
    pipeline: str = "feedcheck_batch"
    trigger: str = "manual"
    as_of: dt.date = R.DEFAULT_AS_OF
    file_type: str | None = None


def final_table(target_table: str, schema: str = FINAL_SCHEMA) -> str:
    """The final table a staging table loads into: same name, in ``schema``."""
    return f"{schema}.{target_table.split('.', 1)[-1]}"


class FeedBatch:
    def __init__(self, ctx: FeedContext, cfg: BatchConfig):
        self.ctx = ctx
        self.spark = ctx.spark
        self.cfg = cfg
        self.out = cfg.out_dir.rstrip("/")
        self.log = StatusLog(self.spark, f"{self.out}/status_events", cfg.pipeline, cfg.trigger)
        self._small: bool | None = None

    # Input -------------------------------------------------------------------

    def arrived(self) -> DataFrame:
        """The table whose paths say which files have arrived."""
        return self.ctx.billing

    def rows(self) -> DataFrame:
        """The billing rows of the arrived files."""
        return self.ctx.billing

    def readable(self, validated: DataFrame) -> DataFrame:
        """The validated files that can be loaded."""
        return validated

    def findings(self, sel: DataFrame, rows: DataFrame) -> DataFrame:
        """Findings of the selected files."""
        return validation.validate_rows(
            rows.select("path", "line_no", *BILLING_COLUMNS),
            sel,
            validation.rules_in_play(self.ctx.resolved_rules, sel),
            self.ctx.registry,
            self.cfg.as_of,
            small_files=self._small,
        )

    # Selection ---------------------------------------------------------------

    def selected(self) -> DataFrame:
        """Latest registration per stored name that is NEW and active, has a current
        layout and rows, and is not finished in the status log."""
        q = self.ctx.t.import_queue
        latest = queue.latest_registration(q, by="stored_name").withColumn("path", queue.queue_path())
        latest = latest.filter((F.col("status") == F.lit(queue.NEW)) & (F.col("active") == 1))
        if self.cfg.file_type is not None:
            latest = latest.filter(F.col("file_type") == F.lit(self.cfg.file_type))
        cur = catalog.current_layouts(self.ctx.resolved_layouts).withColumnRenamed("client_name", "client")
        sel = latest.join(F.broadcast(cur.select("client", "file_type", "layout_id", "key_columns")), ["client", "file_type"])
        sel = sel.join(self.arrived().select("path").distinct(), "path", "left_semi")
        sel = sel.join(self.log.finished().withColumnRenamed("file_id", "queue_id"), "queue_id", "left_anti")
        cols = ["queue_id", "path", "stored_name", "client", "file_type", "landed_ts", "layout_id", "key_columns"]
        path = f"{self.out}/selected/run_id={self.cfg.run_id}"
        sel.select(*cols).write.mode("overwrite").parquet(path)
        selected = self.spark.read.parquet(path)
        # One size check for every per-file table of the batch (none has more rows).
        self._small = selected.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
        return selected

    def per_file(self, df: DataFrame) -> DataFrame:
        """``df`` (at most one row per selected file) marked for broadcast when the batch
        is small enough."""
        if self._small is None:
            return broadcast_if_small(df)
        return F.broadcast(df) if self._small else df

    # Validation --------------------------------------------------------------

    def _validate(self, sel: DataFrame, run_id: str) -> DataFrame:
        ctx = self.ctx
        files = self.per_file(sel)
        rows = self.rows().join(files.select("path"), "path", "left_semi")
        findings = self.findings(sel, rows)
        base = f"{self.out}/findings"
        detail = self.spark.read.parquet(write_run_partition(findings, f"{base}/detail", run_id))
        grouped = reports.group_findings(detail)
        grouped = self.spark.read.parquet(write_run_partition(grouped, f"{base}/grouped", run_id))
        repeated = ctx.layout_duplicate_keys_rows(sel, rows)
        repeated = self.spark.read.parquet(write_run_partition(repeated, f"{base}/duplicate_keys", run_id))
        report = reports.file_report(sel, reports.rule_summary(detail), reports.sample_findings(grouped))
        write_run_partition(report, f"{base}/file_report", run_id)

        n_lines = rows.select("path", "line_no").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
        per_line = detail.groupBy("path", "line_no").agg(F.count(F.lit(1)).alias("_n"))
        per_file = per_line.groupBy("path").agg(
            F.sum("_n").cast("long").alias("n_findings"), F.count("line_no").alias("bad_lines")
        )
        rk = ctx.repeated_key_counts(sel, repeated)
        summary = (
            sel.select("queue_id", "path", "layout_id")
            .join(n_lines, "path", "left")
            .join(per_file, "path", "left")
            .join(rk, "path", "left")
            .select(
                "queue_id",
                "path",
                "layout_id",
                F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                F.coalesce("n_findings", F.lit(0)).cast("long").alias("n_findings"),
                F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
                F.col("repeated_keys").cast("long").alias("repeated_keys"),
            )
            .withColumn(
                "passed", (F.col("n_findings") == 0) & (F.coalesce("repeated_keys", F.lit(0)) == 0)
            )
        )
        return self.spark.read.parquet(write_run_partition(summary, f"{self.out}/validation", run_id))

    def validate(self, sel: DataFrame) -> DataFrame:
        """Validate the selected files; returns one summary row per validated file."""
        self.log.record(sel, queue.VALIDATING, self.cfg.run_ts)
        try:
            return self._validate(sel, self.cfg.run_id).select(*SUMMARY_COLUMNS)
        except Exception:
            return self._validate_one_by_one(sel)

    def _validate_one_by_one(self, sel: DataFrame) -> DataFrame:
        # File ids are queue metadata, not data rows.
        ids = [r.queue_id for r in sel.select("queue_id").collect()]
        parts = []
        for qid in ids:
            one = sel.filter(F.col("queue_id") == qid)
            try:
                parts.append(self._validate(one, f"{self.cfg.run_id}-q{qid}").select(*SUMMARY_COLUMNS))
            except Exception as error:
                self.log.record(one, queue.ERROR, self.cfg.run_ts, str(error).strip().splitlines()[0])
        if not parts:
            return sel.limit(0).select("queue_id", "path", "layout_id").withColumns(
                {c: F.lit(None).cast("long") for c in SUMMARY_COLUMNS[3:7]}
            ).withColumn("passed", F.lit(None).cast("boolean"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # Loading -----------------------------------------------------------------

    def load(self, validated: DataFrame, sel: DataFrame) -> DataFrame:
        """Transform and load validated files of feeds with a load spec.

        Per feed, the snapshot is overwritten with the cleaned rows of its latest file;
        files whose required columns are all present and filled are staged and their
        rows appended to the feed's final table. Findings play no part in this.
        """
        ctx = self.ctx
        specs = ctx.t.load_specs
        files = (
            validated.select("queue_id", "path")
            .join(sel.select("queue_id", "client", "file_type", "stored_name"), "queue_id")
            .join(F.broadcast(specs.select("client", "file_type", "target_table")), ["client", "file_type"])
        )
        self.log.record(files, queue.LOADING, self.cfg.run_ts)
        lines = self.rows().join(self.per_file(files.select("path")), "path", "left_semi")
        # The files' distinct lines feed the checks, the counts and the transform, feed by feed.
        lines = validation.distinct_lines(lines.select("path", "line_no", *BILLING_COLUMNS))
        feeds = files.select("path", projections.feed_number("client", "file_type").alias("_feed")).distinct()
        lines = materialize(lines.join(self.per_file(feeds), "path"), "load-lines", by=("_feed",))
        checks = projections.enforce_required_columns(lines, files, specs)
        ok = checks.groupBy("path").agg(F.bool_and("ok").alias("ok"))
        counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
        verdict = files.join(ok, "path", "left").join(counts, "path", "left").select(
            "queue_id", "path", "client", "file_type", "target_table",
            F.coalesce("ok", F.lit(True)).alias("ok"),
            F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        )
        verdict = self.spark.read.parquet(
            write_run_partition(verdict, f"{self.out}/load_checks", self.cfg.run_id)
        )
        failures: dict = {}
        transformed = projections.sql_transform(self.spark, lines, files, specs, failures)
        stamped = projections.empty_to_null(
            projections.add_audit_columns(transformed, files.select("path", "stored_name"), self.cfg.run_ts)
        ).join(self.per_file(files.select("path", "queue_id", "target_table")), "path")
        results = []
        for (client, file_type), reason in failures.items():
            feed = (F.col("client") == client) & (F.col("file_type") == file_type)
            results.append(self._refused(verdict.filter(feed), reason))
            verdict = verdict.filter(~feed)
        try:
            results.append(self._load_feeds(verdict, stamped))
        except Exception:
            # One feed's rows failed: every feed on its own. Feeds are catalogue rows, and
            # what has been written already is replaced, not repeated.
            for feed in verdict.select("target_table").distinct().collect():
                own = F.col("target_table") == feed.target_table
                try:
                    results.append(self._load_feeds(verdict.filter(own), stamped.filter(own)))
                except Exception as error:
                    results.append(self._refused(verdict.filter(own), str(error).strip().splitlines()[0]))
        out = functools.reduce(DataFrame.unionByName, results)
        return self.spark.read.parquet(write_run_partition(out, f"{self.out}/loads", self.cfg.run_id))

    def _refused(self, verdict: DataFrame, reason: str) -> DataFrame:
        """Set files to ERROR and keep the reason."""
        self.log.record(verdict, queue.ERROR, self.cfg.run_ts, reason)
        return self._results(verdict, loaded=False)

    def _results(self, verdict: DataFrame, loaded: bool) -> DataFrame:
        ok = F.col("ok") if loaded else F.lit(False)
        return verdict.select(
            "queue_id",
            "path",
            "target_table",
            F.when(ok, F.col("n_lines")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
            F.when(ok, F.lit(queue.DONE)).otherwise(F.lit(queue.ERROR)).alias("status"),
        )

    def _load_feeds(self, verdict: DataFrame, stamped: DataFrame) -> DataFrame:
        """Snapshot, stage and load the feeds in ``verdict``, one job per step.

        Snapshots and staging are replaced feed by feed; staging is also cleared for feeds
        that have nothing to load. The final table keeps each delivery's rows in a partition
        of their own, so that loading a delivery again replaces its rows.
        """
        replace = {"partitionOverwriteMode": "dynamic"}
        staging = f"{self.out}/warehouse/staging"
        latest = verdict.groupBy("target_table").agg(F.max_by("path", "queue_id").alias("path"))
        snapshot = stamped.join(self.per_file(latest), ["target_table", "path"], "left_semi")
        snapshot.write.mode("overwrite").options(**replace).partitionBy("target_table").parquet(f"{self.out}/snapshots")
        good = verdict.filter("ok")
        to_load = stamped.join(self.per_file(good.select("queue_id")), "queue_id", "left_semi")
        to_load.write.mode("overwrite").options(**replace).partitionBy("target_table").parquet(staging)
        feeds = good.select("target_table").distinct()
        for feed in verdict.select("target_table").distinct().exceptAll(feeds).collect():
            overwrite_table(to_load.limit(0).drop("target_table"), f"{staging}/target_table={feed.target_table}")
        staged = self.spark.read.schema(to_load.schema).parquet(staging).join(self.per_file(feeds), "target_table", "left_semi")
        final = F.concat(F.lit(FINAL_SCHEMA + "."), F.substring_index("target_table", ".", -1))
        staged.withColumn("final_table", final).drop("target_table").write.mode("overwrite").options(**replace).partitionBy(
            "final_table", "queue_id"
        ).parquet(f"{self.out}/warehouse/final")
        self.log.record(good, queue.DONE, self.cfg.run_ts)
        self.log.record(verdict.filter("not ok"), queue.ERROR, self.cfg.run_ts, "required columns are missing or empty")
        return self._results(verdict, loaded=True)

    # Whole batch -------------------------------------------------------------

    def run(self) -> DataFrame:
        """Select, validate, load; one row per selected file with its final status."""
        sel = self.selected()
        validated = self.validate(sel)
        readable = self.readable(validated)
        loaded = self.load(readable, sel)
        no_spec = readable.join(loaded.select("queue_id"), "queue_id", "left_anti").join(
            self.ctx.t.load_specs.select("client", "file_type").distinct().join(
                sel.select("queue_id", "client", "file_type"), ["client", "file_type"]
            ).select("queue_id"),
            "queue_id",
            "left_anti",
        )
        self.log.record(no_spec, queue.DONE, self.cfg.run_ts)
        res = (
            sel.select("queue_id", "path")
            .join(validated.select("queue_id", "n_findings"), "queue_id", "left")
            .join(loaded.select("queue_id", "rows_loaded", F.col("status").alias("_load")), "queue_id", "left")
            .join(no_spec.select("queue_id", F.lit(True).alias("_nospec")), "queue_id", "left")
        )
        final = (
            F.when(F.col("n_findings").isNull(), F.lit(queue.ERROR))
            .when(F.col("_nospec"), F.lit(queue.DONE))
            .when(F.col("_load").isNotNull(), F.col("_load"))
            .otherwise(F.lit(queue.ERROR))
        )
        out = res.select(
            "queue_id",
            "path",
            final.alias("final_status"),
            "n_findings",
            F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        )
        return self.spark.read.parquet(write_run_partition(out, f"{self.out}/batches", self.cfg.run_id))


class LandedBatch(FeedBatch):
    """A batch that starts from raw delivered text files.

    Problems of the file as a whole count as findings. A file with the wrong extension is
    not read and ends as ERROR; all others are bound to billing columns and loaded.
    """

    def arrived(self) -> DataFrame:
        return self.ctx.t.file_lines

    def selected(self) -> DataFrame:
        sel = super().selected()
        lines = self.ctx.t.file_lines.join(self.per_file(sel.select("path")), "path", "left_semi")
        self.landed = filechecks.LandedFiles(lines, self.ctx.file_map)
        return sel

    @functools.cached_property
    def _bound(self) -> DataFrame:
        return materialize(landed.bound_rows(self.landed).drop("_present"), "bound-rows")

    def rows(self) -> DataFrame:
        return self._bound

    def findings(self, sel: DataFrame, rows: DataFrame) -> DataFrame:
        rule_rows = validation.rules_in_play(self.ctx.resolved_rules, sel)
        found = landed.validate_landed_files(self.landed, rule_rows, self.ctx.registry, self.cfg.as_of)
        return found.join(self.per_file(sel.select("path")), "path", "left_semi")

    def readable(self, validated: DataFrame) -> DataFrame:
        bad = filechecks.check_extension(self.landed).select("path")
        refused = validated.join(self.per_file(bad), "path", "left_semi")
        self.log.record(refused, queue.ERROR, self.cfg.run_ts, "the file does not have its layout's extension")
        return validated.join(self.per_file(bad), "path", "left_anti")


def write_findings(ctx: FeedContext, base: str, run_id: str) -> DataFrame:
    """Write detail findings, grouped findings and (when any) duplicate keys under
    ``run_id``; returns (kind, run_id, n_rows) per written table."""
    spark = ctx.spark
    detail = spark.read.parquet(write_run_partition(ctx.findings, f"{base}/detail", run_id))
    grouped = spark.read.parquet(write_run_partition(reports.group_findings(detail), f"{base}/grouped", run_id))
    written = [("detail", detail), ("grouped", grouped)]
    dups = keys.duplicate_keys(ctx.billing)
    dup_path = f"{base}/duplicate_keys/run_id={run_id}"
    if dups.limit(1).count() > 0:
        written.append(("duplicate_keys", spark.read.parquet(write_run_partition(dups, f"{base}/duplicate_keys", run_id))))
    elif path_exists(spark, dup_path):
        overwrite_table(dups, dup_path)
    counts = [(kind, run_id, df.count()) for kind, df in written]
    return spark.createDataFrame(counts, "kind string, run_id string, n_rows long")
