"""Catalogue-driven validation: every file's rules in one pass over its rows.

The rules of all layouts in play are compiled into one projection. A rule shared by
several layouts is evaluated once, guarded by a flag of its file, so the plan has
one scan of the rows, no Python, and a single shuffle of the findings themselves.
Rule rows are catalogue data (bounded), so they are the only thing collected.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.functions import rules as R
from feedcheck.functions.registry import DateWindow, RuleRegistry
from feedcheck.operators.rules import Check, apply_checks
from feedcheck.runtime import broadcast_if_small
from feedcheck.tables import BILLING_COLUMNS, FINDINGS_COLUMNS


def compile_rules(
    rule_rows: Iterable[dict],
    registry: RuleRegistry,
    columns: Sequence[str] = BILLING_COLUMNS,
    present_col: str | None = None,
) -> tuple[list[Check], dict[str, list[int]]]:
    """Turn resolved rule rows into guarded checks.

    Each check is guarded by a boolean column that says whether the row's layout is one of the
    check's. These columns are returned by name with their layouts; they depend on the file alone.

    ``rule_rows`` holds dicts with layout_id, column_name, rule_name, data_type and
    required. Rules on columns outside ``columns`` and rules the registry cannot build
    are skipped. A required flag adds one REQUIRED check per column and layout.
    """
    known = set(columns)
    by_rule: dict[tuple, set[int]] = defaultdict(set)
    required: dict[str, set[int]] = defaultdict(set)
    built: dict[tuple, Column] = {}
    for r in rule_rows:
        col, name, arg, lay = r["column_name"], r["rule_name"], r["data_type"], r["layout_id"]
        if col not in known:
            continue
        sig = (name, col, arg)
        if sig not in built:
            code = registry.build(name, col, arg, F.col)
            if code is None:
                continue
            built[sig] = code
        if name == "IsNull":
            required[col].add(lay)
            continue
        by_rule[sig].add(lay)
        if r.get("required"):
            required[col].add(lay)

    guards: dict[tuple[int, ...], str] = {}

    def guard(layouts: set[int], code: Column, col: str) -> Column:
        cond = F.col(guards.setdefault(tuple(sorted(layouts)), f"_guard{len(guards)}"))
        if present_col is not None:
            cond = cond & F.array_contains(F.col(present_col), F.lit(col))
        return F.when(cond, code)

    checks: list[Check] = []
    for col in sorted(required):
        checks.append((col, F.lit(None).cast("string"), guard(required[col], R.required_code(F.col(col)), col)))
    for sig in sorted(by_rule, key=lambda s: (s[1], s[0], s[2] or "")):
        name, col, arg = sig
        checks.append((col, F.col(col), guard(by_rule[sig], built[sig], col)))
    return checks, {name: list(layouts) for layouts, name in guards.items()}


def validate_rows(
    rows: DataFrame,
    files: DataFrame,
    rule_rows: Iterable[dict],
    registry: RuleRegistry | None = None,
    as_of: dt.date = R.DEFAULT_AS_OF,
    min_date: dt.date = R.DEFAULT_MIN_DATE,
    present_col: str | None = None,
    small_files: bool | None = None,
) -> DataFrame:
    """Findings of each row against its file's layout rules.

    ``rows`` has path, line_no and billing columns; ``files`` maps path to layout_id
    (one row per file, so it is broadcast when small). With ``present_col`` (an array
    column of the row naming the columns its file delivered), rules on other columns
    are skipped. ``small_files`` states a size check already made on ``files``.
    Returns one row per distinct (path, line_no, column_name, code).
    """
    window = DateWindow(min_date=min_date, as_of=as_of)
    reg = (registry or RuleRegistry(known_columns=tuple(rows.columns))).with_window(window)
    reg.known_columns = set(rows.columns)
    value_cols = [c for c in rows.columns if c not in ("path", "line_no", present_col)]
    checks, guards = compile_rules(rule_rows, reg, columns=value_cols, present_col=present_col)
    # Which rules apply is settled once per file: Java compiles the rules only while they are few bytes.
    file_layouts = files.select("path", *[F.col("layout_id").isin(layouts).alias(g) for g, layouts in guards.items()])
    if small_files is None:
        file_layouts = broadcast_if_small(file_layouts)
    elif small_files:
        file_layouts = F.broadcast(file_layouts)
    tagged = rows.join(file_layouts, "path")
    return apply_checks(tagged, checks).select(*FINDINGS_COLUMNS)


def rules_in_play(resolved_rules: DataFrame, files: DataFrame) -> list[dict]:
    """Collect the resolved rule rows of the layouts that some file uses (catalogue rows only)."""
    layouts = files.select("layout_id").distinct()
    rows = resolved_rules.join(layouts, "layout_id", "left_semi").orderBy("layout_rule_id").collect()
    return [r.asDict() for r in rows]


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (path, line_no). Copies of a line are identical in every column, so a
    plain DISTINCT (hash aggregation) keeps exactly one of each."""
    return rows.distinct()


def stack_findings(*frames: DataFrame) -> DataFrame:
    """UNION ALL of findings tables by column name, duplicates kept."""
    out = frames[0].select(*FINDINGS_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*FINDINGS_COLUMNS))
    return out


def rule_usage(
    lines: DataFrame,
    files: DataFrame,
    layout_rules: DataFrame,
    rule_defs: DataFrame,
    registry: RuleRegistry | None = None,
    as_of: dt.date = R.DEFAULT_AS_OF,
) -> DataFrame:
    """Per catalogue rule: the files and lines it was applied to and the findings it alone gives.

    ``lines`` are distinct billing lines and ``files`` maps path to layout_id. All rules are
    counted in one aggregation over the lines. Rules that cannot be applied, or whose layout
    no file uses, have 0 in all counts.
    """
    reg = (registry or RuleRegistry()).with_window(DateWindow(as_of=as_of))
    reg.known_columns = set(BILLING_COLUMNS)
    defs = rule_defs.select("rule_id", "rule_name", "active").distinct()
    rules = layout_rules.distinct().join(F.broadcast(defs), "rule_id", "left")
    counted: dict[tuple, tuple[int, Column]] = {}  # what is counted: its place and its code
    layouts: dict[int, set[int]] = defaultdict(set)

    def place(layout: int, *rule) -> int:
        name, column, arg = rule
        if rule not in counted:
            counted[rule] = len(counted), reg.build(name, column, arg, F.col)
        layouts[counted[rule][0]].add(layout)
        return counted[rule][0]

    rows = []
    for r in rules.collect():  # catalogue rows
        usable = r.active == 1 and r.column_name in reg.known_columns
        places = None
        if usable and reg.build(r.rule_name, r.column_name, r.data_type, F.col) is not None:
            required = [("IsNull", r.column_name, None)] if r.required == 1 or r.rule_name == "IsNull" else []
            own = [] if r.rule_name == "IsNull" else [(r.rule_name, r.column_name, r.data_type)]
            places = [place(r.layout_id, *rule) for rule in required + own]
        rows.append((r.layout_rule_id, r.layout_id, r.column_name, r.rule_name, places))
    schema = "layout_rule_id int, layout_id int, column_name string, rule_name string, places array<int>"
    applied = lines.sparkSession.createDataFrame(rows, schema)

    sums = [
        F.count_if(F.when(F.col("layout_id").isin(sorted(layouts[at])), code).isNotNull()).alias(f"_{at}")
        for at, code in counted.values()
    ]
    tagged = lines.join(broadcast_if_small(files.select("path", "layout_id")), "path")
    per_file = tagged.groupBy("layout_id", "path").agg(F.count(F.lit(1)).alias("n_lines"), *sums)
    per_layout = per_file.groupBy("layout_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.array(*[F.sum(f"_{at}") for at, _ in counted.values()]).cast("array<bigint>").alias("_found"),
    )
    found = F.aggregate("places", F.lit(0).cast("long"), lambda n, at: n + F.get("_found", at))

    def unless_unused(c: Column) -> Column:
        return F.coalesce(F.when(F.col("places").isNotNull(), c), F.lit(0)).cast("long")

    return applied.join(F.broadcast(per_layout), "layout_id", "left").select(
        "layout_rule_id", "layout_id", "column_name", "rule_name",
        unless_unused(F.col("n_files")).alias("n_files"),
        unless_unused(F.col("n_lines")).alias("n_lines"),
        unless_unused(found).alias("n_findings"),
    )
