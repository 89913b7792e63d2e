"""History of past runs, column profiles and the split of clean and faulty lines."""

import pytest

from feedcheck import jobs
from feedcheck.context import FeedContext
from feedcheck.operators import history, profiling
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

pytestmark = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def test_past_runs_match_reference_sql(spark, scale):
    con = duck(data_dir(scale))
    assert_same(jobs.load_history(spark, data_dir(scale)), con, history.LOAD_HISTORY_SQL)
    assert_same(jobs.repeated_loads(spark, data_dir(scale)), con, history.REPEATED_LOADS_SQL)
    assert_same(jobs.findings_delta(spark, data_dir(scale)), con, history.FINDINGS_DELTA_SQL)


def test_column_profile_matches_reference_sql(spark, scale):
    columns = ["client", "file_type", "column_name", "n_lines", "n_missing", "n_distinct", "max_length"]
    found = jobs.profile_feed_columns(spark, data_dir(scale))
    assert_same(found, duck(data_dir(scale)), profiling.FEED_COLUMN_COUNTS_SQL, columns)


def test_quarantined_lines_are_those_with_findings(spark, scale):
    held = jobs.quarantine_lines(spark, data_dir(scale)).collect()
    findings = FeedContext(spark, data_dir(scale)).findings.select("path", "line_no", "column_name", "code").collect()
    got = [(r.path, r.line_no, reason.column_name, reason.code) for r in held for reason in r.reasons]
    assert held and sorted(got) == sorted(map(tuple, findings))
    assert all(r.reasons == sorted(r.reasons) for r in held)
