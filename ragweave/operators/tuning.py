"""Prompt tuning as table jobs: examples, keyed split, demo sets,
bootstrapped demos, proposed instructions and the candidate leaderboard.

The search follows the stages of instruction-and-demonstration
optimisation (Opsahl-Ong et al., 2024) but scores a whole grid of
candidates in one distributed job instead of a sequential trial loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragweave.functions.text import hash32, is_blank, token_list, trim_ws
from ragweave.models.generators import Generator
from ragweave.operators.common import ratio

BASELINE = 1


def to_examples(df: DataFrame, key: str, inputs: dict[str, str], labels: dict[str, str]) -> DataFrame:
    """Rows as examples: ``key`` becomes ``example_id``; input columns are
    marked ``role=input`` and label columns ``role=label`` in the column
    metadata, so later jobs know which fields to feed the program."""
    cols = [F.col(key).cast("bigint").alias("example_id")]
    cols += [F.col(src).alias(dst, metadata={"role": "input"}) for dst, src in inputs.items()]
    cols += [F.col(src).alias(dst, metadata={"role": "label"}) for dst, src in labels.items()]
    return df.select(*cols)


def keyed_split(df: DataFrame, key: str = "example_id", train_weight: float = 0.7,
                seed: int = 15) -> DataFrame:
    """Assign 'train' or 'validation' from a hash of (seed, key) alone, so a
    row's side never changes with partitioning, order or other rows."""
    u = hash32(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string"))) / F.lit(4294967296.0)
    return df.withColumn("split", F.when(u < train_weight, "train").otherwise("validation"))


def sample_demo_sets(train: DataFrame, n_sets: int = 8, per_set: int = 4,
                     seed: int = 0) -> DataFrame:
    """``n_sets`` sets of ``per_set`` distinct eligible examples each.

    Each set ranks the eligible examples by a seeded hash of (set, example)
    and keeps the first ``per_set``; ``row_number() <= per_set`` is planned
    as a partial top-n per partition, so no set is gathered whole.
    """
    eligible = train.filter(~is_blank(F.col("question")) & ~is_blank(F.col("response")))
    sets = eligible.withColumn("set_id", F.explode(F.sequence(F.lit(1), F.lit(n_sets))))
    h = hash32(F.concat_ws(":", F.lit(str(seed)), F.col("set_id").cast("string"),
                           F.col("example_id").cast("string")))
    w = Window.partitionBy("set_id").orderBy(h, "example_id")
    return (sets.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per_set)
            .select(F.col("set_id").cast("int"), (F.col("_r") - 1).cast("int").alias("pos"),
                    "example_id", "question", "response"))


def demo_arrays(demo_sets: DataFrame) -> DataFrame:
    """One row per set with its demos as an ordered array."""
    return (demo_sets.groupBy("set_id").agg(F.array_sort(F.collect_list(
        F.struct("pos", "question", "response"))).alias("_d"))
        .select("set_id", F.transform("_d", lambda d: F.struct(
            d["question"].alias("question"), d["response"].alias("response"))).alias("demos")))


def bootstrap_demo_sets(passed_runs: DataFrame, n_sets: int = 8, max_demos: int = 3,
                        seed: int = 0) -> DataFrame:
    """Keep up to ``max_demos`` passing runs per set as demos. Runs are
    spread over sets by a seeded hash ranking per set."""
    sets = passed_runs.withColumn("set_id", F.explode(F.sequence(F.lit(1), F.lit(n_sets))))
    h = hash32(F.concat_ws(":", F.lit(str(seed)), F.col("set_id").cast("string"),
                           F.col("example_id").cast("string")))
    w = Window.partitionBy("set_id").orderBy(h, "example_id")
    return (sets.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_demos)
            .select(F.col("set_id").cast("int"), (F.col("_r") - 1).cast("int").alias("pos"),
                    "example_id", "question", "response"))


def top_terms(train: DataFrame, n: int = 5, min_len: int = 4) -> DataFrame:
    """The training questions' most frequent tokens (a one-row profile)."""
    terms = (train.select(F.explode(token_list(F.col("question"))).alias("t"))
             .filter(F.length("t") >= min_len)
             .groupBy("t").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.col("n").desc(), "t").limit(n))
    return terms.agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "t")))
                     .alias("_t")).select(F.transform("_t", lambda x: x["t"]).alias("terms"))


INSTRUCTION_TEMPLATES = [
    "Answer the question using only the context. Focus on: {terms}.",
    "Given the context and the question, write a short, precise answer about {terms}.",
    "Use the retrieved passages to answer. Quote the passage sentences that mention {terms}.",
]


def propose_instructions(baseline: DataFrame, train: DataFrame, demo_sets: DataFrame,
                         n_instructions: int = 3, first_id: int = 1000,
                         generator: Generator | None = None, n_terms: int = 5, min_len: int = 4) -> DataFrame:
    """Candidate programs: the baseline (one row) as is, plus every proposed
    instruction paired with every demo set.

    Instructions are proposed from a profile of the training set: the most
    frequent question terms of at least ``min_len`` letters, ``n_terms`` for
    each instruction. They fill templates in turn; every further round over the
    templates takes the next terms. A ``generator`` (keyed by ``i``) is asked to
    improve each of them; where it fails, the filled template stays. Candidates
    have unique ids from ``first_id`` on and fan out with ``explode`` over the
    small arrays of instructions and sets (bounded by the parameters).
    """
    cycle = len(INSTRUCTION_TEMPLATES)
    terms = top_terms(train, n_terms * -(-n_instructions // cycle), min_len)
    instr = terms.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.replace(
            F.lit(INSTRUCTION_TEMPLATES[i % cycle]), F.lit("{terms}"),
            F.array_join(F.slice("terms", i // cycle * n_terms + 1, n_terms), ", ")).alias("instructions"))
        for i in range(n_instructions)])).alias("x")).select("x.*")
    if generator:
        asked = instr.withColumn("prompt", F.concat(F.lit(
            "Write a better instruction for answering questions from retrieved passages. Reply with it alone.\n"
            "Instruction: "), F.col("instructions")))
        written = F.when(~is_blank(F.col("completion")), trim_ws(F.col("completion")))
        instr = generator.generate(asked).select("i", F.coalesce(written, "instructions").alias("instructions"))
    sets = demo_arrays(demo_sets)
    base = baseline.select("program_id", "name", "k", "instructions", "fields", "demos")
    pairs = (sets.select("set_id", "demos",
                         F.explode(instr.select(F.collect_list(F.struct("i", "instructions"))).scalar()).alias("x"))
             .select("set_id", "demos", "x.i", "x.instructions"))
    width = F.greatest(F.lit(100), sets.agg(F.max("set_id") + 1).scalar())
    b = base.select(F.struct("program_id", "k", "fields").alias("b")).scalar()
    cands = (pairs.select("*", b["k"].alias("k"), b["fields"].alias("fields"),
                          b["program_id"].alias("parent_id"))
        .select((F.lit(first_id) + F.col("i") * width + F.col("set_id")).cast("bigint").alias("program_id"),
                F.concat(F.lit("candidate-i"), F.col("i").cast("string"), F.lit("-s"),
                         F.col("set_id").cast("string")).alias("name"),
                "parent_id", "k", "instructions", "fields", "demos"))
    return base.withColumn("parent_id", F.lit(None).cast("bigint")).select(
        "program_id", "name", "parent_id", "k", "instructions", "fields", "demos").unionByName(cands)


def rank_candidates(rows: DataFrame, baseline: int = BASELINE) -> DataFrame:
    """Leaderboard: score = passed / rows per program; ties rank the
    baseline first, then lower ids; ``best`` marks rank 1."""
    per = rows.groupBy("program_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.count_if(F.col("passed")).alias("n_passed"))
    per = per.withColumn("score", ratio(F.col("n_passed"), F.col("n_rows")))
    w = Window.orderBy(F.col("score").desc(), (F.col("program_id") != baseline).asc(), "program_id")
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("best", F.col("rank") == 1))
