"""Saved-program jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragweave.operators import programs as P
from ragweave.plans.sqltext import qnorm
from ragweave.session import read_table, run_dir
from ragweave.sources.programs import PROGRAM_COLUMNS, read_programs, write_programs

PROGRAM_DEMOS_SQL = """
SELECT program_id, CAST(pos - 1 AS INTEGER) AS demo_pos, d.question, d.response
FROM (SELECT program_id, unnest(demos) AS d, generate_subscripts(demos, 1) AS pos FROM programs)
"""


def program_demos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every few-shot demo of every program as its own row."""
    return P.program_demos(read_table(spark, tables_dir, "programs"))


PROGRAM_LINEAGE_SQL = """
WITH RECURSIVE w(program_id, cur, par, depth, path) AS (
  SELECT program_id, program_id, parent_id, 0, [program_id] FROM programs
  UNION ALL
  SELECT w.program_id, p.program_id, p.parent_id, w.depth + 1, list_append(w.path, p.program_id)
  FROM w JOIN programs p ON p.program_id = w.par
  WHERE NOT list_contains(w.path, p.program_id)
),
l AS (SELECT *, CASE WHEN par IS NULL THEN cur END AS root_id FROM w
      QUALIFY depth = max(depth) OVER (PARTITION BY program_id))
SELECT l.program_id, l.root_id, CAST(l.depth AS INTEGER) AS depth,
       CAST(len(s.demos) AS INTEGER) AS n_demos,
       CASE WHEN l.root_id IS NOT NULL THEN s.instructions = r.instructions END AS same_instructions
FROM l JOIN programs s ON s.program_id = l.program_id
LEFT JOIN programs r ON r.program_id = l.root_id
"""


def program_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root baseline, depth and demo count of every program."""
    return P.program_lineage(read_table(spark, tables_dir, "programs"))


DEMO_LEAKAGE_SQL = f"""
WITH d AS (SELECT program_id, CAST(pos - 1 AS INTEGER) AS demo_pos, {qnorm('d.question')} AS n
           FROM (SELECT program_id, unnest(demos) AS d, generate_subscripts(demos, 1) AS pos FROM programs))
SELECT d.program_id, d.demo_pos, e.request_id FROM d JOIN eval_cases e ON d.n = {qnorm('e.request')}
"""


def demo_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demos that repeat an evaluation question."""
    return P.demo_leakage(read_table(spark, tables_dir, "programs"),
                          read_table(spark, tables_dir, "eval_cases"))


SAVE_PROGRAMS_SQL = "SELECT " + ", ".join(PROGRAM_COLUMNS) + " FROM programs"


def save_programs(spark: SparkSession, tables_dir: str,
                  out_dir: str | None = None) -> DataFrame:
    """Write every program as a saved-program file and read them back."""
    path = f"{out_dir or run_dir(spark, 'save_programs')}/programs"
    write_programs(read_table(spark, tables_dir, "programs"), path)
    return read_programs(spark, path)
