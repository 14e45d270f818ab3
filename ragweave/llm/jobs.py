"""Named jobs over a folder of tables, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragweave.llm import near_duplicates as near
from ragweave.llm.credentials import find_secrets
from ragweave.llm.decontamination import benchmark_matches
from ragweave.llm.html_text import extract_main_text
from ragweave.llm.labels import id_remainder, labelled_sample
from ragweave.llm.language_model import count_windows, count_words, frequent_words, score_fluency, train_masked_model
from ragweave.llm.packing import pack_documents
from ragweave.llm.quality import score_quality, train_quality
from ragweave.llm.repetition import measure_repetition, repetition_verdict
from ragweave.llm.source_divergence import source_divergence
from ragweave.llm.toxicity import score_toxicity, train_toxicity
from ragweave.llm.url_filter import filter_urls
from ragweave.session import read_table

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
#: verdict, host and path of the rules for page addresses
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
#: parts of host names that mark gambling, advert, pharmacy and spam sites
BLOCKED_NAMES = ["adult", "ads", "bets", "casino", "pills", "spam"]


def document_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose shingle sets are at least 80 % similar."""
    docs = read_table(spark, tables_dir, "documents")
    return near.near_duplicates(docs).withColumnRenamed("id", "doc_id").select("doc_id", "n_shingles", "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str, per_class: int = 2000) -> DataFrame:
    """Score every document for toxicity, learning from two thirds of the
    labelled ids; the other third is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = train_toxicity(labelled_sample(docs, labels, "toxic", per_class))
    return (score_toxicity(docs, model, score_col="score")
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, tables_dir: str, per_class: int = 3000) -> DataFrame:
    """Score every document for quality, learning from four fifths of the
    labelled ids; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = train_quality(labelled_sample(docs, labels, "quality", per_class))
    return (score_quality(docs, model, score_col="score")
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))


def document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark passage, in any order."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; one row per piece,
    with a checksum in place of its ids."""
    return piece_checksums(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def piece_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` with the byte-level vocabulary in ``tokenizer_dir``, by
    default the folder that TOKENIZER_DIR names."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document's repetition; keep those of at least 20 words
    that repeat themselves little."""
    measured = repetition_verdict(measure_repetition(read_table(spark, tables_dir, "documents")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"), "longest_repeat")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document under a network fitted to all documents."""
    docs = read_table(spark, tables_dir, "documents")
    words = count_words(docs)
    frequent = frequent_words(words)
    return score_fluency(docs, train_masked_model(count_windows(docs, frequent), frequent), words)


def page_url_verdicts(spark: SparkSession, tables_dir: str, blocked_hosts: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by its address. ``blocked_hosts`` is a block
    list with a column ``host``; without one, only names tell unwanted hosts."""
    return filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES, BLOCKED_NAMES, blocked_hosts=blocked_hosts)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, as places without their texts; weak parts
    only where they complete a credential."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed("strong"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def language_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
