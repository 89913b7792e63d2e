"""The validation catalogue: layouts, rules and load specs, resolved to feeds.

The catalogue is small and fixed in size, so its joins are broadcast. The one table
here that grows with the data is the file-to-layout map (one row per delivered file),
and it is broadcast only behind a size check (see ``runtime.broadcast_if_small``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.functions.registry import ROW_RULES
from feedcheck.operators.queue import DEFAULT_FILE_TYPE, NEW, QUEUED, latest_registration, queue_path


def resolve_layouts(
    layouts: DataFrame, client_names: DataFrame, file_types: DataFrame, extensions: DataFrame
) -> DataFrame:
    """Active layouts with their client, file type and extension names and split lists.

    ``is_current`` marks the highest ``layout_id`` per client and file type.
    """
    joined = (
        layouts.filter(F.col("active") == 1)
        .join(F.broadcast(client_names), "client_id")
        .join(F.broadcast(file_types), "file_type_id")
        .join(F.broadcast(extensions), "extension_id")
    )
    feed = Window.partitionBy("client_name", "file_type")
    return joined.select(
        "layout_id",
        "client_name",
        "file_type",
        "extension",
        "encoding",
        (F.col("has_header") == 1).alias("has_header"),
        F.split(F.col("header"), ",").alias("header_columns"),
        F.split(F.col("key_columns"), ",").alias("key_columns"),
        (F.col("layout_id") == F.max("layout_id").over(feed)).alias("is_current"),
    )


def current_layouts(resolved_layouts: DataFrame) -> DataFrame:
    return resolved_layouts.filter("is_current").drop("is_current")


def resolve_rules(layout_rules: DataFrame, rule_defs: DataFrame) -> DataFrame:
    """Layout column rules joined to their active rule definitions."""
    defs = rule_defs.filter(F.col("active") == 1).select("rule_id", "rule_name")
    return layout_rules.join(F.broadcast(defs), "rule_id").select(
        "layout_rule_id",
        "layout_id",
        "column_name",
        "rule_name",
        "data_type",
        (F.col("required") == 1).alias("required"),
    )


def resolve_feeds(resolved_layouts: DataFrame, resolved_rules: DataFrame, load_specs: DataFrame) -> DataFrame:
    """One row per feed: its current layout, its row rules in order and its load spec."""
    cur = current_layouts(resolved_layouts)
    row_rules = (
        resolved_rules.filter(F.col("rule_name").isin(*ROW_RULES))
        .groupBy("layout_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "layout_rule_id",
                        "column_name",
                        "rule_name",
                        "data_type",
                        "required",
                    )
                )
            ).alias("rr")
        )
    )
    specs = (
        load_specs.groupBy("client", "file_type")
        .agg(F.min_by(F.struct("spec_id", "required_columns"), F.col("spec_id")).alias("s"))
        .select(
            F.col("client").alias("client_name"),
            "file_type",
            F.col("s.spec_id").alias("spec_id"),
            F.col("s.required_columns").alias("required_columns_text"),
        )
    )
    out = cur.join(F.broadcast(row_rules), "layout_id", "left").join(
        F.broadcast(specs), ["client_name", "file_type"], "left"
    )
    rule_t = "array<struct<column_name:string,rule_name:string,data_type:string,required:boolean>>"
    return out.select(
        "client_name",
        "file_type",
        "layout_id",
        "encoding",
        "has_header",
        "key_columns",
        F.coalesce(
            F.transform(
                "rr",
                lambda r: F.struct(
                    r["column_name"].alias("column_name"),
                    r["rule_name"].alias("rule_name"),
                    r["data_type"].alias("data_type"),
                    r["required"].alias("required"),
                ),
            ),
            F.array().cast(rule_t),
        ).alias("row_rules"),
        "spec_id",
        F.when(
            F.col("required_columns_text").isNotNull(),
            F.split("required_columns_text", ","),
        )
        .otherwise(F.array().cast("array<string>"))
        .alias("required_columns"),
    )


def pending_checks(
    import_queue: DataFrame, resolved_layouts: DataFrame, resolved_rules: DataFrame, file_type: str = DEFAULT_FILE_TYPE
) -> DataFrame:
    """Every pending file of ``file_type`` with the current layout of its client and the
    rules it needs; one row without a rule when the layout has none."""
    pending = import_queue.filter(F.col("status").isin(NEW, QUEUED) & (F.col("file_type") == F.lit(file_type)))
    layouts = current_layouts(resolved_layouts).filter(F.col("file_type") == F.lit(file_type)).drop("file_type")
    files = pending.select("queue_id", queue_path().alias("path"), F.col("client").alias("client_name"))
    return (
        files.join(F.broadcast(layouts), "client_name")
        .join(F.broadcast(resolved_rules), "layout_id", "left")
        .select(
            "queue_id", "path", "layout_id", "extension", "encoding", "has_header", "header_columns", "key_columns",
            "layout_rule_id", "column_name", "rule_name", "data_type", "required",
        )
    )


def check_rule_catalog(layout_rules: DataFrame, rule_defs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Layout rules of active layouts that cannot be applied, with the first reason."""
    lay = layouts.filter(F.col("active") == 1).select(
        "layout_id", F.split(F.col("header"), ",").alias("header_columns")
    )
    defs = rule_defs.select("rule_id", "rule_name", F.col("active").alias("rule_active"))
    r = layout_rules.join(F.broadcast(lay), "layout_id").join(F.broadcast(defs), "rule_id", "left")
    dt_ = F.col("data_type")
    spec_ok = dt_.isin("Inteiro", "Float", "Data;dd/MM/yyyy", "Data;yyyy-MM-dd HH:mm:ss") | dt_.rlike(
        r"^Texto[0-9]*[1-9][0-9]*\z"
    )
    reason = (
        F.when(F.col("rule_name").isNull(), F.lit("UNKNOWN_RULE"))
        .when(F.col("rule_active") != 1, F.lit("INACTIVE_RULE"))
        .when((F.col("rule_name") == "IsTipo") & ~F.coalesce(spec_ok, F.lit(False)), F.lit("BAD_SPEC"))
        .when(
            F.col("rule_name").isin("ValoresIn", "IsCNPJCliente") & (dt_.isNull() | (dt_ == "")),
            F.lit("MISSING_ARG"),
        )
        .when(~F.array_contains("header_columns", F.col("column_name")), F.lit("UNKNOWN_COLUMN"))
    )
    return (
        r.select("layout_rule_id", "layout_id", "column_name", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def file_layouts(queue: DataFrame, resolved_layouts: DataFrame) -> DataFrame:
    """Each registered file's current layout, via the client and type of its latest queue row.

    One row per path that has a current layout. Columns: path, queue_id, stored_name,
    client, file_type, status, active, landed_ts, layout_id, extension, encoding,
    has_header, header_columns, key_columns.
    """
    latest = latest_registration(queue, by="path").select(
        "path", "queue_id", "stored_name", "client", "file_type", "status", "active", "landed_ts"
    )
    cur = current_layouts(resolved_layouts).withColumnRenamed("client_name", "client")
    return latest.join(F.broadcast(cur), ["client", "file_type"]).select(
        "path",
        "queue_id",
        "stored_name",
        "client",
        "file_type",
        "status",
        "active",
        "landed_ts",
        "layout_id",
        "extension",
        "encoding",
        "has_header",
        "header_columns",
        "key_columns",
    )


# Reference SQL (DuckDB) over the catalogue tables, used as test oracles.

RESOLVE_LAYOUTS_SQL = r"""
WITH j AS (
  SELECT l.layout_id, c.client_name, t.file_type, e.extension, l.encoding,
         l.has_header = 1 AS has_header, string_split(l.header, ',') AS header_columns,
         string_split(l.key_columns, ',') AS key_columns
  FROM layouts l
  JOIN client_names c ON c.client_id = l.client_id
  JOIN file_types t ON t.file_type_id = l.file_type_id
  JOIN extensions e ON e.extension_id = l.extension_id
  WHERE l.active = 1
)
SELECT *, layout_id = max(layout_id) OVER (PARTITION BY client_name, file_type) AS is_current FROM j
"""

RESOLVE_RULES_SQL = r"""
SELECT r.layout_rule_id, r.layout_id, r.column_name, d.rule_name, r.data_type, r.required = 1 AS required
FROM layout_rules r JOIN rule_defs d ON d.rule_id = r.rule_id
WHERE d.active = 1
"""

CHECK_RULE_CATALOG_SQL = r"""
WITH r AS (
  SELECT lr.*, d.rule_name, d.active AS rule_active, string_split(l.header, ',') AS header_columns
  FROM layout_rules lr
  JOIN layouts l ON l.layout_id = lr.layout_id AND l.active = 1
  LEFT JOIN rule_defs d ON d.rule_id = lr.rule_id
), c AS (
  SELECT layout_rule_id, layout_id, column_name,
    CASE
      WHEN rule_name IS NULL THEN 'UNKNOWN_RULE'
      WHEN rule_active <> 1 THEN 'INACTIVE_RULE'
      WHEN rule_name = 'IsTipo' AND NOT coalesce(
             data_type IN ('Inteiro', 'Float', 'Data;dd/MM/yyyy', 'Data;yyyy-MM-dd HH:mm:ss')
             OR regexp_full_match(data_type, 'Texto[0-9]*[1-9][0-9]*'), false) THEN 'BAD_SPEC'
      WHEN rule_name IN ('ValoresIn', 'IsCNPJCliente') AND (data_type IS NULL OR data_type = '') THEN 'MISSING_ARG'
      WHEN NOT list_contains(header_columns, column_name) THEN 'UNKNOWN_COLUMN'
    END AS reason
  FROM r
)
SELECT * FROM c WHERE reason IS NOT NULL
"""
