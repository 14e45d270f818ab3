"""Prompt-tuning jobs over the curated Q&A sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragweave.models import Embedder, ExtractiveGenerator, Generator, HashingEmbedder, Judge, TokenF1Judge
from ragweave.operators import evaluation as EV
from ragweave.operators import generation as GN
from ragweave.operators import tuning as TU
from ragweave.plans.answering import current_index, max_k
from ragweave.plans.sqltext import blank
from ragweave.session import read_table, run_dir, shared_dir
from ragweave.sources.files import scan_csv_multiline
from ragweave.sources.programs import write_programs

SEED = 15


def load_qa_examples(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the Q&A sheet's CSV export (header Row,Question,Answer; quoted
    multi-line fields; doubled quotes) into examples: question is the
    input field and response the label."""
    sheet = scan_csv_multiline(spark, csv_path)
    return TU.to_examples(sheet, "Row", {"question": "Question"}, {"response": "Answer"})


def examples_from_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples straight from the stored Q&A sheet table."""
    sheet = read_table(spark, tables_dir, "qa_sheet")
    return TU.to_examples(sheet, "row_no", {"question": "question"}, {"response": "answer"})


def split_examples(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return TU.keyed_split(examples_from_sheet(spark, tables_dir), seed=seed)


SPLIT_TRAIN_VALIDATION_SQL = f"""
SELECT row_no AS example_id,
       CASE WHEN CAST(('0x' || substr(md5('{SEED}:' || CAST(row_no AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7
            THEN 'train' ELSE 'validation' END AS split
FROM qa_sheet
"""


def split_train_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 70/30 train/validation split with seed 15."""
    return split_examples(spark, tables_dir).select("example_id", "split")


def train_examples(spark, tables_dir):
    return split_examples(spark, tables_dir).filter(F.col("split") == "train").drop("split")


def validation_examples(spark, tables_dir):
    return split_examples(spark, tables_dir).filter(F.col("split") == "validation").drop("split")


SAMPLE_DEMO_SETS_SQL = f"""
WITH e AS (SELECT row_no AS example_id, question, answer AS response FROM qa_sheet
           WHERE CAST(('0x' || substr(md5('{SEED}:' || CAST(row_no AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7
             AND NOT {blank('question')} AND NOT {blank('answer')}),
s AS (SELECT range AS set_id FROM range(1, 9)),
r AS (SELECT s.set_id, e.*, row_number() OVER (PARTITION BY s.set_id ORDER BY
        CAST(('0x' || substr(md5('0:' || CAST(s.set_id AS VARCHAR) || ':' || CAST(e.example_id AS VARCHAR)), 1, 8)) AS BIGINT),
        e.example_id) AS r FROM s, e)
SELECT CAST(set_id AS INTEGER) AS set_id, CAST(r - 1 AS INTEGER) AS pos, example_id, question, response
FROM r WHERE r <= 4
"""


def sample_demo_sets(spark: SparkSession, tables_dir: str, n_sets: int = 8,
                     per_set: int = 4, seed: int = 0) -> DataFrame:
    """Candidate few-shot demo sets drawn from the training split."""
    return TU.sample_demo_sets(train_examples(spark, tables_dir), n_sets, per_set, seed)


def run_programs(spark: SparkSession, tables_dir: str, examples: DataFrame,
                 programs: DataFrame, embedder: Embedder, generator: Generator,
                 judge: Judge, out: str) -> DataFrame:
    """Per-row results of every program on every example: retrieval once
    per example, one stored generation pass, then the judge against the
    example's label."""
    rows = EV.fan_out(examples.select("example_id", "question", F.col("response").alias("label")),
                      programs)
    answered = GN.answer(rows, "example_id", current_index(spark, tables_dir, embedder),
                         embedder, generator, max_k(programs), f"{out}/completions")
    judged = EV.verdicts(answered.withColumnRenamed("question", "request"), judge,
                         request="request", response="response", expected="label")
    return judged.select("program_id", "example_id", F.col("request").alias("question"),
                         "response", "label", "verdict", "passed", "error")


def bootstrap_demos(spark: SparkSession, tables_dir: str, n_sets: int = 8, max_demos: int = 3,
                    embedder: Embedder | None = None, generator: Generator | None = None,
                    judge: Judge | None = None) -> DataFrame:
    """Run the baseline program on the training examples and keep up to
    three passing runs per set as demos."""
    out = run_dir(spark, "bootstrap_demos")
    programs = read_table(spark, tables_dir, "programs").filter(F.col("program_id") == TU.BASELINE)
    runs = run_programs(spark, tables_dir, train_examples(spark, tables_dir), programs,
                        embedder or HashingEmbedder(), generator or ExtractiveGenerator(),
                        judge or TokenF1Judge(), out)
    passed = runs.filter("passed").select("example_id", "question", "response")
    return TU.bootstrap_demo_sets(passed, n_sets, max_demos)


def propose_instructions(spark: SparkSession, tables_dir: str, n_instructions: int = 3,
                         generator: Generator | None = None) -> DataFrame:
    """Candidate programs: proposed instructions paired with demo sets."""
    baseline = read_table(spark, tables_dir, "programs").filter(F.col("program_id") == TU.BASELINE)
    return TU.propose_instructions(baseline, train_examples(spark, tables_dir),
                                   sample_demo_sets(spark, tables_dir), n_instructions, generator=generator)


def rank_candidates(spark: SparkSession, tables_dir: str, candidates: DataFrame | None = None,
                    embedder: Embedder | None = None, generator: Generator | None = None,
                    judge: Judge | None = None) -> DataFrame:
    """Score programs (default: the saved programs) on the validation
    examples; returns the leaderboard with the chosen program."""
    out = run_dir(spark, "rank_candidates")
    programs = candidates if candidates is not None else read_table(spark, tables_dir, "programs")
    rows = run_programs(spark, tables_dir, validation_examples(spark, tables_dir), programs,
                        embedder or HashingEmbedder(), generator or ExtractiveGenerator(),
                        judge or TokenF1Judge(), out)
    return TU.rank_candidates(rows)


def tune_program(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 embedder: Embedder | None = None, generator: Generator | None = None,
                 judge: Judge | None = None) -> DataFrame:
    """Search instructions and demos against the judge on the Q&A sheet,
    and save the best program as a saved-program file. Returns the
    leaderboard of all candidates."""
    out = out_dir or f"{shared_dir(spark)}/ragweave/tuned_programs"
    candidates = propose_instructions(spark, tables_dir)
    cand_path = f"{run_dir(spark, 'tune_candidates')}"
    candidates.write.mode("overwrite").parquet(cand_path)
    stored = spark.read.parquet(cand_path)
    board = rank_candidates(spark, tables_dir, stored, embedder, generator, judge)
    best = stored.join(board.filter("best").select("program_id"), "program_id")
    write_programs(best.withColumn("created_at", F.current_timestamp())
                   .withColumn("dependency_versions", F.array(F.struct(
                       F.lit("pyspark").alias("package"), F.lit(spark.version).alias("version")))),
                   f"{out}/{run_dir(spark, 'x').rsplit('/', 1)[1]}")
    return board
