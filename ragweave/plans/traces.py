"""Trace jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragweave.operators import traces as T
from ragweave.session import read_table

DUR = "(epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0"


def spans_from_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six trace spans per logged answer."""
    return T.spans_from_answers(read_table(spark, tables_dir, "request_log"))


TRACE_INTEGRITY_SQL = """
WITH j AS (SELECT s.*, p.span_id AS pid, p.start_ts AS p_start, p.end_ts AS p_end
           FROM trace_spans s LEFT JOIN trace_spans p
             ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id),
g AS (SELECT trace_id, count(*) AS n_spans,
             list_sort(list_filter([
               CASE WHEN count(*) FILTER (WHERE parent_span_id IS NULL) = 0 THEN 'no_root' END,
               CASE WHEN count(*) FILTER (WHERE parent_span_id IS NULL) > 1 THEN 'many_roots' END,
               CASE WHEN count(*) FILTER (WHERE parent_span_id IS NOT NULL AND pid IS NULL) > 0 THEN 'missing_parent' END,
               CASE WHEN count(*) FILTER (WHERE end_ts IS NULL) > 0 THEN 'unfinished' END,
               CASE WHEN count(*) FILTER (WHERE end_ts < start_ts) > 0 THEN 'ends_before_start' END,
               CASE WHEN count(*) FILTER (WHERE start_ts < p_start OR end_ts > p_end) > 0 THEN 'outside_parent' END
             ], lambda x: x IS NOT NULL)) AS issues
      FROM j GROUP BY trace_id)
SELECT * FROM g WHERE len(issues) > 0
"""


def trace_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken traces and their issues."""
    return T.trace_integrity(read_table(spark, tables_dir, "trace_spans"))


TRACE_SLOWEST_STEP_SQL = f"""
WITH d AS (SELECT *, {DUR} AS dur FROM trace_spans),
r AS (SELECT trace_id, max(dur) AS total_ms FROM d WHERE parent_span_id IS NULL GROUP BY trace_id
      HAVING count(*) = 1),
s AS (SELECT trace_id, name, dur FROM d WHERE parent_span_id IS NOT NULL AND dur IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY dur DESC, name) = 1),
l AS (SELECT trace_id, sum(dur) AS lm FROM d WHERE name = 'lm.call' GROUP BY trace_id)
SELECT r.trace_id, r.total_ms, s.name AS slowest_step, s.dur AS slowest_ms,
       CASE WHEN r.total_ms = 0 THEN NULL ELSE coalesce(l.lm, 0) / r.total_ms END AS lm_share
FROM r LEFT JOIN s USING (trace_id) LEFT JOIN l USING (trace_id) WHERE r.total_ms IS NOT NULL
"""


def trace_slowest_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total time, slowest step and model-call share per finished trace."""
    return T.trace_slowest_step(read_table(spark, tables_dir, "trace_spans"))


TRACE_STEP_LATENCY_SQL = f"""
WITH d AS (SELECT name, status, {DUR} AS dur FROM trace_spans),
o AS (SELECT name, dur, row_number() OVER (PARTITION BY name ORDER BY dur) AS pos,
             count(*) OVER (PARTITION BY name) AS n FROM d WHERE dur IS NOT NULL),
p AS (SELECT name, max(dur) FILTER (WHERE pos = CAST(ceil(n * 0.95) AS BIGINT)) AS p95_ms FROM o GROUP BY name)
SELECT name, count(*) AS n_spans, count(*) FILTER (WHERE status = 'ERROR') AS n_errors,
       count(*) FILTER (WHERE dur IS NULL) AS n_open, avg(dur) AS mean_ms, any_value(p.p95_ms) AS p95_ms
FROM d LEFT JOIN p USING (name) GROUP BY name
"""


def trace_step_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency and failures per traced step."""
    return T.trace_step_latency(read_table(spark, tables_dir, "trace_spans"))
