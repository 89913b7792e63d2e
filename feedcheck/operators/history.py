"""What past batch runs recorded: loads per target table, and findings of repeated deliveries.

Rows that a run wrote twice count once. Loads are aggregated per file before they are summed,
and findings are compared by one aggregation, so no delivery is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.operators import queue
from feedcheck.runtime import broadcast_if_small


def load_history(load_results: DataFrame, status_events: DataFrame) -> DataFrame:
    """Per target table and run: files loaded and refused, rows appended, first and last event.

    A file's outcome is its last status in the run. Rows of a stopped run count as appended,
    although its files are neither loaded nor refused.
    """
    file = ["run_id", "queue_id"]
    outcomes = status_events.groupBy(*file).agg(
        F.max_by("status", "event_id").alias("status"), F.min("event_ts").alias("started"), F.max("event_ts").alias("ended")
    )
    results = load_results.select(*file, "target_table", "rows_loaded").distinct()
    return results.join(outcomes, file, "left").groupBy("target_table", "run_id").agg(
        F.count_if(F.col("status") == queue.DONE).alias("files_loaded"),
        F.count_if(F.col("status") == queue.ERROR).alias("files_refused"),
        F.sum("rows_loaded").alias("rows_appended"),
        F.min("started").alias("started_ts"),
        F.max("ended").alias("ended_ts"),
    )


def findings_delta(status_events: DataFrame, run_findings: DataFrame) -> DataFrame:
    """Findings that appeared or disappeared when a file was delivered again.

    Each validated registration is compared with the one before it under the same stored name,
    both by the last run that finished validating them.
    """
    validated = status_events.filter(F.col("status") == queue.LOADING).groupBy("stored_name", "queue_id").agg(
        F.max("run_id").alias("run_id")
    )
    before = Window.partitionBy("stored_name").orderBy("queue_id")
    pairs = validated.withColumns(
        {"previous_queue_id": F.lag("queue_id").over(before), "previous_run_id": F.lag("run_id").over(before)}
    ).filter(F.col("previous_queue_id").isNotNull())
    names = ["stored_name", "previous_queue_id", "queue_id"]
    # Both sides of a comparison, the later one counted +1 and the earlier one -1.
    later = pairs.select(*names, F.col("queue_id").alias("_queue"), F.col("run_id").alias("_run"), F.lit(1).alias("side"))
    earlier = pairs.select(
        *names, F.col("previous_queue_id").alias("_queue"), F.col("previous_run_id").alias("_run"), F.lit(-1).alias("side")
    )
    finding = ["line_no", "column_name", "code", "value"]
    found = run_findings.select(F.col("queue_id").alias("_queue"), F.col("run_id").alias("_run"), *finding).distinct()
    sides = later.unionByName(earlier).join(found, ["_queue", "_run"])
    changed = sides.groupBy(*names, *finding).agg(F.sum("side").alias("side")).filter("side <> 0")
    change = F.when(F.col("side") > 0, F.lit("APPEARED")).otherwise(F.lit("DISAPPEARED"))
    return changed.select(*names, change.alias("change"), *finding)


def repeated_loads(load_results: DataFrame, status_events: DataFrame) -> DataFrame:
    """Registrations whose rows several runs appended to one target table.

    Per target table and ``queue_id``: the runs in ascending order and ``surplus_rows``, all they
    appended except what the latest run did. Copies of a result count once and refused loads not
    at all. ``stored_name`` comes from the registration's latest event.
    """
    loads = load_results.distinct().filter("rows_loaded <> 0").groupBy("target_table", "queue_id").agg(
        F.sort_array(F.collect_list("run_id")).alias("run_ids"),
        (F.sum("rows_loaded") - F.max_by("rows_loaded", "run_id")).cast("long").alias("surplus_rows"),
    )
    loads = loads.filter(F.size("run_ids") > 1)
    events = status_events.join(broadcast_if_small(loads.select("queue_id").distinct()), "queue_id", "left_semi")
    names = events.groupBy("queue_id").agg(F.max_by("stored_name", "event_id").alias("stored_name"))
    return loads.join(names, "queue_id", "left").select("target_table", "queue_id", "stored_name", "run_ids", "surplus_rows")


# Reference SQL (DuckDB), used as test oracles.

LOAD_HISTORY_SQL = r"""
WITH last AS (
  SELECT e.* FROM status_events e
  WHERE event_id = (SELECT max(event_id) FROM status_events x WHERE x.run_id = e.run_id AND x.queue_id = e.queue_id)
), r AS (SELECT DISTINCT * FROM load_results)
SELECT r.target_table, r.run_id,
  count(*) FILTER (WHERE last.status = 'DONE') AS files_loaded,
  count(*) FILTER (WHERE last.status = 'ERROR') AS files_refused,
  CAST(sum(r.rows_loaded) AS BIGINT) AS rows_appended,
  min((SELECT min(event_ts) FROM status_events x WHERE x.run_id = r.run_id AND x.queue_id = r.queue_id)) AS started_ts,
  max((SELECT max(event_ts) FROM status_events x WHERE x.run_id = r.run_id AND x.queue_id = r.queue_id)) AS ended_ts
FROM r LEFT JOIN last ON last.run_id = r.run_id AND last.queue_id = r.queue_id
GROUP BY r.target_table, r.run_id
"""

FINDINGS_DELTA_SQL = r"""
WITH v AS (
  SELECT stored_name, queue_id, max(run_id) AS run_id FROM status_events WHERE status = 'LOADING' GROUP BY ALL
), p AS (
  SELECT b.stored_name, a.queue_id AS previous_queue_id, a.run_id AS previous_run_id, b.queue_id, b.run_id
  FROM v b JOIN v a ON a.stored_name = b.stored_name
   AND a.queue_id = (SELECT max(queue_id) FROM v x WHERE x.stored_name = b.stored_name AND x.queue_id < b.queue_id)
), l AS (
  SELECT p.stored_name, p.previous_queue_id, p.queue_id, f.line_no, f.column_name, f.code, f.value
  FROM p JOIN run_findings f ON f.run_id = p.run_id AND f.queue_id = p.queue_id
), e AS (
  SELECT p.stored_name, p.previous_queue_id, p.queue_id, f.line_no, f.column_name, f.code, f.value
  FROM p JOIN run_findings f ON f.run_id = p.previous_run_id AND f.queue_id = p.previous_queue_id
)
SELECT *, 'APPEARED' AS change FROM (SELECT * FROM l EXCEPT SELECT * FROM e)
UNION ALL SELECT *, 'DISAPPEARED' FROM (SELECT * FROM e EXCEPT SELECT * FROM l)
"""

REPEATED_LOADS_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_results WHERE rows_loaded <> 0)
SELECT target_table, queue_id,
  (SELECT arg_max(stored_name, event_id) FROM status_events e WHERE e.queue_id = r.queue_id) AS stored_name,
  list(run_id ORDER BY run_id) AS run_ids, CAST(sum(rows_loaded) - arg_max(rows_loaded, run_id) AS BIGINT) AS surplus_rows
FROM r GROUP BY target_table, queue_id HAVING count(*) > 1
"""
