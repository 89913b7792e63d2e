"""Physical plans: fused rules read the rows once, stay in the JVM and shuffle at most once."""

import contextlib
import io
import re

from feedcheck import jobs
from feedcheck.runtime import sql_conf
from tests.conftest import data_dir


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M))


def test_fused_rules_plan(spark):
    plan = plan_text(jobs.union_findings(spark, data_dir("sf0.01")))
    assert scans(plan) == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only exchange spreads the single-split scan by line key; the de-duplication
    # reuses that partitioning.
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "ReadSchema: struct<path:string,line_no:bigint," in plan


def test_validation_plan_reads_rows_once(spark):
    plan = plan_text(jobs.validate(spark, data_dir("sf0.01")))
    details = [b for b in re.split(r"\n(?=\(\d+\) )", plan) if re.match(r"\(\d+\) Scan parquet", b)]
    assert sum("billing_records.parquet" in b for b in details) == 1
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_single_rule_scan_is_pruned(spark):
    plan = plan_text(jobs.rule_tax_id(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<path:string,line_no:bigint,party_type:string,tax_id:string>" in plan


def test_java_compiles_the_fused_rules(spark):
    with sql_conf(spark, spark__sql__adaptive__enabled="false"):
        code = plan_text(jobs.union_findings(spark, data_dir("sf0.001")), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000  # larger methods are only interpreted


def test_java_compiles_the_rules_of_a_catalogue(spark):
    with sql_conf(spark, spark__sql__adaptive__enabled="false"):
        code = plan_text(jobs.validate(spark, data_dir("sf0.1")), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000
