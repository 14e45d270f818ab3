"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, tables_dir) over all that its
predecessor kept: toxic documents go, then poor ones; one document of each
group of near duplicates stays; documents that hold benchmark passages go; the
rest is packed. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragweave.llm import jobs
from ragweave.llm.decontamination import benchmark_matches
from ragweave.llm.labels import labelled_sample
from ragweave.llm.near_duplicates import near_duplicates
from ragweave.llm.quality import score_quality, train_quality
from ragweave.llm.toxicity import score_toxicity, train_toxicity
from ragweave.session import read_table, run_dir


def _scored(score: Callable[..., DataFrame], docs: DataFrame, model: object) -> tuple[DataFrame, Column]:
    """``docs`` with a score in a column that none of theirs is named like."""
    column = "_" * (1 + max(map(len, docs.columns))) + "score"
    return score(docs, model, keep=docs.columns, score_col=column), F.col(column)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit, null texts included."""
    labels = read_table(spark, tables_dir, "labels")
    model = train_toxicity(labelled_sample(docs, labels, "toxic", per_class=2000))
    scored, score = _scored(score_toxicity, docs, model)
    return scored.where(score < jobs.TOXIC_FROM).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; texts without a word go."""
    labels = read_table(spark, tables_dir, "labels")
    model = train_quality(labelled_sample(docs, labels, "quality", per_class=3000))
    scored, score = _scored(score_quality, docs, model)
    return scored.where(score >= jobs.GOOD_FROM).select(*docs.columns)


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``rows``, told apart by id and text,
    as ids may be null or repeated. ``rows`` has the ids as ``id`` and hashes as ``print``."""
    gone = (F.xxhash64(docs["text"]) == rows["print"]) & docs["doc_id"].eqNullSafe(rows["id"])
    return docs.join(rows, gone, "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group, once."""
    extra = near_duplicates(docs).where("not is_first").select("id", "print")
    return _without(docs, extra).dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold less than half of every benchmark passage."""
    named = docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("print")).alias("row"), "text")
    found = benchmark_matches(named, read_table(spark, tables_dir, "benchmark"), id_col="row")
    return _without(docs, found.select("row.*").distinct())


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 1,024 tokens."""
    return jobs.piece_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared
    folder and read again, so a lost executor repeats one stage at most."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
