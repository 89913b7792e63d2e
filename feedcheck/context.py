"""A run's shared inputs: the tables of one folder and the frames derived from them.

Jobs build on one ``FeedContext`` so that the catalogue resolution, the file-to-layout
map and the validation findings are defined once per run.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.functions import rules as R
from feedcheck.functions.registry import RuleRegistry
from feedcheck.operators import catalog, keys, queue, reports, validation
from feedcheck.operators.filechecks import LandedFiles
from feedcheck.runtime import BROADCAST_MAX_ROWS, materialize
from feedcheck.tables import BILLING_COLUMNS, Tables


class FeedContext:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: dt.date = R.DEFAULT_AS_OF,
        registry: RuleRegistry | None = None,
    ):
        self.spark = spark
        self.t = Tables(spark, folder)
        self.as_of = as_of
        self.registry = registry

    @functools.cached_property
    def billing(self) -> DataFrame:
        return self.t.billing_records

    # The catalogue and the per-file maps are small and used by many steps of a run, so
    # they are kept in executor memory once computed.

    @functools.cached_property
    def resolved_layouts(self) -> DataFrame:
        t = self.t
        return catalog.resolve_layouts(t.layouts, t.client_names, t.file_types, t.extensions).persist()

    @functools.cached_property
    def resolved_rules(self) -> DataFrame:
        return catalog.resolve_rules(self.t.layout_rules, self.t.rule_defs).persist()

    @functools.cached_property
    def file_map(self) -> DataFrame:
        """Every registered path with its current layout."""
        return catalog.file_layouts(self.t.import_queue, self.resolved_layouts).persist()

    @functools.cached_property
    def small_files(self) -> bool:
        """One size check on the file map, for every per-file table of the run."""
        return self.file_map.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS

    @functools.cached_property
    def latest_by_path(self) -> DataFrame:
        return queue.latest_registration(self.t.import_queue, by="path").persist()

    @functools.cached_property
    def billing_files(self) -> DataFrame:
        """Files with a layout and rows in billing_records (one row per path)."""
        paths = self.billing.select("path").distinct()
        return self.file_map.join(paths, "path", "left_semi")

    @functools.cached_property
    def rule_rows(self) -> list[dict]:
        return validation.rules_in_play(self.resolved_rules, self.file_map)

    @functools.cached_property
    def findings(self) -> DataFrame:
        """Catalogue-driven findings of every billing file with a layout."""
        return validation.validate_rows(
            self.billing.select("path", "line_no", *BILLING_COLUMNS),
            self.file_map,
            self.rule_rows,
            registry=self.registry,
            as_of=self.as_of,
            small_files=self.small_files,
        )

    @functools.cached_property
    def kept_findings(self) -> DataFrame:
        """The findings written once to the shared folder, for steps that read them twice or more."""
        return materialize(self.findings, "findings")

    @functools.cached_property
    def lines(self) -> DataFrame:
        """Distinct billing lines."""
        return validation.distinct_lines(self.billing)

    @functools.cached_property
    def grouped(self) -> DataFrame:
        return materialize(reports.group_findings(self.kept_findings), "grouped")

    @functools.cached_property
    def summary(self) -> DataFrame:
        return reports.rule_summary(self.kept_findings)

    @functools.cached_property
    def samples(self) -> DataFrame:
        return reports.sample_findings(self.grouped)

    @functools.cached_property
    def landed(self) -> LandedFiles:
        return LandedFiles(self.t.file_lines, self.file_map)

    def layout_duplicate_keys_rows(self, files: DataFrame, rows: DataFrame | None = None) -> DataFrame:
        """Repeated keys per file over its layout's key columns, as (path, key_columns,
        key_values, n_lines). Layouts whose key names a non-billing column are skipped."""
        rows = self.billing if rows is None else rows
        return keys.repeated_layout_keys(keys.layout_key_lines(rows, files)).drop("first_line")

    def repeated_key_counts(self, files: DataFrame, repeated_rows: DataFrame) -> DataFrame:
        """Per file: the number of rows of ``layout_duplicate_keys_rows`` for it (0 when
        none), or NULL when its layout's key names a non-billing column."""
        unknown = F.array_except("key_columns", F.array(*[F.lit(c) for c in BILLING_COLUMNS]))
        counts = repeated_rows.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
        return files.select("path", (F.size(unknown) == 0).alias("_ok")).join(counts, "path", "left").select(
            "path", F.when(F.col("_ok"), F.coalesce("_n", F.lit(0))).cast("long").alias("repeated_keys")
        )
