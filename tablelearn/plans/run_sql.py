"""Reference SQL (DuckDB dialect) for the run-history jobs over ``run_metrics``."""

# Runs ordered by (run_ts, run_id); the latest run is the last one.
LATEST_RUN = """
latest AS (SELECT run_id FROM run_metrics ORDER BY run_ts DESC, run_id DESC LIMIT 1)"""

RUN_LATEST_SQL = f"""
WITH {LATEST_RUN}
SELECT DISTINCT r.run_id, run_ts, task, model, k, metric, item, value
FROM run_metrics r JOIN latest USING (run_id)
"""

# The history after appending the latest run to all other rows, once.
RUN_METRICS_APPEND_SQL = f"""
WITH {LATEST_RUN}
SELECT r.* FROM run_metrics r WHERE run_id NOT IN (SELECT run_id FROM latest)
UNION ALL
SELECT DISTINCT r.* FROM run_metrics r JOIN latest USING (run_id)
"""

RUN_HISTORY_RUNS_SQL = """
WITH per_row AS (
  SELECT run_id, run_ts, task, model, k, metric, item, value, count(*) AS copies
  FROM run_metrics GROUP BY ALL)
SELECT run_id, max(run_ts) AS run_ts, list_sort(list_distinct(list(task))) AS tasks,
       count(*) AS metric_rows, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows
FROM per_row GROUP BY run_id
"""

LATEST_METRICS_BY_TASK_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_metrics),
t AS (SELECT task, arg_max(run_id, (run_ts, run_id)) AS run_id FROM d GROUP BY task)
SELECT d.task, model, k, metric, item, d.run_id, run_ts, value
FROM d JOIN t ON d.task = t.task AND d.run_id = t.run_id
"""

RUN_METRIC_TREND_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_metrics),
t AS (SELECT run_id, max(run_ts) AS run_time FROM d GROUP BY run_id),
p AS (SELECT d.*, lag(d.run_id) OVER w AS previous_run_id, lag(value) OVER w AS previous_value
      FROM d JOIN t USING (run_id)
      WINDOW w AS (PARTITION BY task, model, k, metric, item ORDER BY run_time, d.run_id))
SELECT run_id, run_ts, task, model, k, metric, item, value, previous_run_id, previous_value,
       value - previous_value AS change
FROM p
"""
