"""Saved prompt programs: demos as rows, lineage, and demo leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.functions.text import normal_question
from ragweave.session import checkpoint


def program_demos(programs: DataFrame) -> DataFrame:
    """One row per few-shot demo with its 0-based position."""
    return programs.select(
        "program_id", F.posexplode("demos").alias("demo_pos", "d")
    ).select("program_id", F.col("demo_pos").cast("int"),
             F.col("d.question").alias("question"),
             F.col("d.response").alias("response"))


def program_lineage(programs: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Follow parent links to the baseline of every program.

    Iterative frontier join: each round moves every unfinished chain one
    link up with an equi-join on program_id. A chain that reaches a missing
    parent or revisits a program stops with a null root. Rounds are bounded
    by the longest chain (at most the number of programs).
    """
    p = programs.select("program_id", "parent_id", "instructions", "demos")
    links = p.select(F.col("program_id").alias("cur"),
                     F.col("parent_id").alias("_par"))
    state = p.select("program_id", F.col("program_id").alias("cur"),
                     F.lit(0).alias("depth"),
                     F.array(F.col("program_id")).alias("path"),
                     F.lit(None).cast("bigint").alias("root_id"),
                     F.lit(False).alias("done"))
    limit = max_depth if max_depth is not None else p.count() + 1
    for _ in range(limit):
        open_ = state.filter(~F.col("done"))
        if open_.isEmpty():
            break
        step = (open_.join(links, "cur", "left")
                .join(links.select(F.col("cur").alias("_par"),
                                   F.lit(True).alias("_exists")), "_par", "left"))
        at_root = F.col("_par").isNull()
        broken = ~at_root & (F.col("_exists").isNull()
                             | F.array_contains(F.col("path"), F.col("_par")))
        moved = step.select(
            "program_id",
            F.when(at_root | broken, F.col("cur")).otherwise(F.col("_par")).alias("cur"),
            F.when(at_root | broken, F.col("depth")).otherwise(F.col("depth") + 1).alias("depth"),
            F.when(at_root | broken, F.col("path"))
            .otherwise(F.concat("path", F.array("_par"))).alias("path"),
            F.when(at_root, F.col("cur")).otherwise(F.lit(None).cast("bigint")).alias("root_id"),
            (at_root | broken).alias("done"))
        state = checkpoint(state.filter(F.col("done")).unionByName(moved))
    roots = p.select(F.col("program_id").alias("root_id"),
                     F.col("instructions").alias("root_instructions"))
    return (state.join(p, "program_id").join(roots, "root_id", "left")
            .select("program_id", "root_id", F.col("depth").cast("int"),
                    F.size("demos").cast("int").alias("n_demos"),
                    F.when(F.col("root_id").isNotNull(),
                           F.col("instructions") == F.col("root_instructions"))
                    .alias("same_instructions")))


def demo_leakage(programs: DataFrame, cases: DataFrame) -> DataFrame:
    """Demos whose question repeats an evaluation question."""
    demos = program_demos(programs).withColumn("_n", normal_question(F.col("question")))
    qs = cases.select("request_id", normal_question(F.col("request")).alias("_n"))
    return demos.join(qs, "_n").select("program_id", "demo_pos", "request_id")
