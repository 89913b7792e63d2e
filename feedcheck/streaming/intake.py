"""Incremental intake: each newly landed text file validated exactly once.

Raw lines (path, byte_offset, raw) arrive as a file stream in which all lines of a
delivered file arrive together. Every micro-batch is validated end to end
(``plans.landed.validate_landed_files``), so lines are numbered within each file, not
per batch. Exactly-once output on an at-least-once ``foreachBatch``:

- findings and the batch's file list are written to their own ``batch_id=N`` folders
  with overwrite, so a replayed batch replaces its earlier attempt;
- files already recorded by an earlier batch (``batch_id < N``) are skipped, so a path
  that shows up again is not counted twice;
- the lines of a file that no registration ties to a layout yet are kept under the batch that
  brought them, and validated by the first batch that finds one;
- the stream checkpoint remembers which source files were consumed across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.context import FeedContext
from feedcheck.operators import catalog
from feedcheck.operators.filechecks import LandedFiles
from feedcheck.plans.landed import validate_landed_files
from feedcheck.runtime import materialize, run_dir
from feedcheck.sinks.files import path_exists
from feedcheck.tables import FINDINGS_SCHEMA


class Intake:
    """``files`` gives the current file-to-layout map; it is asked once per micro-batch."""

    def __init__(self, ctx: FeedContext, out_dir: str, files: Callable[[], DataFrame] | None = None):
        self.ctx = ctx
        self.spark = ctx.spark
        self.out = out_dir.rstrip("/")
        self.files = files or (lambda: ctx.file_map)

    @property
    def findings_path(self) -> str:
        return f"{self.out}/findings"

    def _earlier(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """What batches before this one wrote under ``name``."""
        path = f"{self.out}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path).filter(F.col("batch_id") < batch_id).drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter(F.col("path").isNotNull()).persist()
        try:
            seen = self._earlier("seen", batch_id, "path string")
            waiting = self._earlier("waiting", batch_id, "path string, byte_offset long, raw binary")
            waiting = waiting.join(seen, "path", "left_anti")
            new = batch.join(seen, "path", "left_anti").join(waiting.select("path").distinct(), "path", "left_anti")
            files = self.files()
            known = files.select("path").distinct()
            new.join(known, "path", "left_anti").write.mode("overwrite").parquet(f"{self.out}/waiting/batch_id={batch_id}")
            ready = materialize(new.unionByName(waiting).join(known, "path", "left_semi"), "intake-lines")
            landed = LandedFiles(ready, files)
            findings = validate_landed_files(landed, self.ctx.rule_rows, self.ctx.registry, self.ctx.as_of)
            findings.write.mode("overwrite").parquet(f"{self.findings_path}/batch_id={batch_id}")
            ready.select("path").distinct().write.mode("overwrite").parquet(f"{self.out}/seen/batch_id={batch_id}")
        finally:
            batch.unpersist()

    def run(self, stream: DataFrame, registrations: DataFrame | None = None) -> None:
        """Process a stream of raw lines until caught up.

        A stream of ``registrations`` makes new ones start a batch too, so that files which
        wait for them are validated even if no other file lands.
        """
        if registrations is not None:
            nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in stream.schema.fields]
            stream = stream.unionByName(registrations.select(*nothing))
        q = (
            stream.writeStream.option("checkpointLocation", f"{self.out}/checkpoint")
            .foreachBatch(self.process)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def findings(self) -> DataFrame:
        if not path_exists(self.spark, self.findings_path):
            return self.spark.createDataFrame([], FINDINGS_SCHEMA)
        return self.spark.read.parquet(self.findings_path).select(*FINDINGS_SCHEMA.fieldNames())


def incremental_intake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream file_lines and import_queue, stop, restart on the same checkpoint, and read all findings."""
    ctx = FeedContext(spark, folder)

    def files() -> DataFrame:
        return catalog.file_layouts(spark.read.parquet(ctx.t.path("import_queue")), ctx.resolved_layouts)

    intake = Intake(ctx, run_dir(spark, "intake"), files)
    for _ in range(2):
        intake.run(ctx.t.stream("file_lines"), ctx.t.stream("import_queue"))
    return intake.findings()
