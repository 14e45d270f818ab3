"""Evaluation: synthetic eval sets, verdicts, run metrics and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragweave.functions.text import (collapse_ws, hash32, is_blank, normal_question, token_list,
                                     trim_ws)
from ragweave.models.judges import Judge
from ragweave.operators.common import ratio


def program_ids_column(programs: DataFrame, program_ids=None):
    """Array of the program ids to run, as a scalar subquery (bounded by
    the number of programs), so rows fan out over programs with
    ``explode`` and an equi-join instead of a cross join."""
    p = programs if program_ids is None else programs.filter(F.col("program_id").isin(list(program_ids)))
    return p.select(F.array_sort(F.collect_list("program_id"))).scalar()


def fan_out(rows: DataFrame, programs: DataFrame, program_ids=None) -> DataFrame:
    """One row per (row, program), with the program's columns."""
    return (rows.withColumn("program_id", F.explode(program_ids_column(programs, program_ids)))
            .join(programs.select("program_id", "k", "instructions", "fields", "demos"),
                  "program_id"))


def synthesize_evals(chunks: DataFrame, num_evals: int = 100, seed: int = 0,
                     description: str = "", guidelines: str = "") -> DataFrame:
    """An evaluation set spread over pages, from chunks as (content, doc_uri).

    Chunks are numbered within their page in a seeded hash order and taken
    round-robin over pages (every page once before any page twice); only
    the first ``num_evals`` per page can ever be needed, so the per-page
    numbering is a bounded top-n per partition. The default question writer
    takes the chunk's longest sentence as the expected answer and asks
    about its first eight tokens; ``description`` and ``guidelines`` are
    for model-backed writers.
    """
    docs = (chunks.select(F.col("unique_chunk_index").alias("key"),
                          F.col("page_content").alias("content"),
                          F.col("source").alias("doc_uri"))
            .filter(F.col("doc_uri").isNotNull()))
    h = hash32(F.concat_ws(":", F.lit(str(seed)), F.col("key")))
    ranked = (docs.withColumn("_h", h)
              .withColumn("_rn", F.row_number().over(Window.partitionBy("doc_uri").orderBy("_h", "key")))
              .filter(F.col("_rn") <= num_evals))
    page_h = hash32(F.concat_ws(":", F.lit(str(seed)), F.col("doc_uri")))
    picked = ranked.orderBy("_rn", page_h, "doc_uri").limit(num_evals)
    sentences = F.filter(F.split("content", r"(?<=[.!?])\s+|\n+"),
                         lambda s: F.length(F.trim(s)) > 0)
    longest = F.aggregate(sentences, F.lit(""),
                          lambda a, s: F.when(F.length(F.trim(s)) > F.length(a), F.trim(s)).otherwise(a))
    topic = F.array_join(F.slice(token_list(longest), 1, 8), " ")
    return picked.select(
        F.concat(F.lit("eval-"), F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), "key"), 256), 1, 24))
        .alias("request_id"),
        F.concat(F.lit("What does the documentation say about "), topic, F.lit("?")).alias("request"),
        longest.alias("expected_response"),
        F.array(F.struct(F.col("doc_uri").alias("doc_uri"), F.col("content").alias("content")))
        .alias("expected_retrieved_context"))


def verdicts(rows: DataFrame, judge: Judge, request: str = "request",
             response: str = "response", expected: str = "expected_response") -> DataFrame:
    """Judge each row; verdict is null without an expected response, and a
    row passes exactly when its verdict is 'YES'."""
    judged = judge.judge(rows, request, response, expected)
    v = F.when(is_blank(F.col(expected)), F.lit(None).cast("string")).otherwise(F.col("verdict"))
    return (judged.withColumn("verdict", v)
            .withColumn("passed", F.coalesce(F.col("verdict") == "YES", F.lit(False))
                        & F.col("error").isNull()))


def evaluation_summary(rows: DataFrame, by: str = "program_id") -> DataFrame:
    """Run metrics per program: rows, errors, judged, pass rate, recall."""
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("error").isNotNull()).alias("n_errors"),
        F.count(F.col("verdict")).alias("n_judged"),
        ratio(F.count_if(F.col("passed")), F.count(F.lit(1))).alias("pass_rate"),
        F.avg("recall_at_5").alias("mean_recall_at_5"))


def compare_programs(rows: DataFrame, baseline: int, candidate: int,
                     key: str = "request_id") -> DataFrame:
    """Baseline against candidate on one eval set: wins, losses, ties."""
    b = rows.filter(F.col("program_id") == baseline).select(key, F.col("passed").alias("_b"))
    c = rows.filter(F.col("program_id") == candidate).select(key, F.col("passed").alias("_c"))
    j = b.join(c, key, "full_outer").select(
        F.coalesce("_b", F.lit(False)).alias("_b"), F.coalesce("_c", F.lit(False)).alias("_c"))
    agg = j.agg(F.count(F.lit(1)).alias("n_cases"),
                F.count_if(F.col("_c") & ~F.col("_b")).alias("wins"),
                F.count_if(F.col("_b") & ~F.col("_c")).alias("losses"),
                F.count_if(F.col("_b") == F.col("_c")).alias("ties"),
                F.count_if("_b").alias("_nb"), F.count_if("_c").alias("_nc"))
    return agg.select(F.lit(baseline).cast("bigint").alias("baseline"),
                      F.lit(candidate).cast("bigint").alias("candidate"),
                      "n_cases", "wins", "losses", "ties",
                      ratio(F.col("_nb"), F.col("n_cases")).alias("baseline_pass_rate"),
                      ratio(F.col("_nc"), F.col("n_cases")).alias("candidate_pass_rate"),
                      (ratio(F.col("_nc"), F.col("n_cases"))
                       - ratio(F.col("_nb"), F.col("n_cases"))).alias("delta"))


def validate_eval_cases(cases: DataFrame, chunks: DataFrame) -> DataFrame:
    """Issues per evaluation case and whether it is usable."""
    sources = chunks.select(F.col("source").alias("_u")).filter(F.col("_u").isNotNull()).distinct()
    pages = (cases.select("request_id", F.explode("expected_retrieved_context").alias("c"))
             .select("request_id", trim_ws(F.col("c.doc_uri")).alias("_u"))
             .join(sources.withColumn("_known", F.lit(True)), "_u", "left")
             .groupBy("request_id").agg(F.count_if(F.col("_known").isNull()).alias("_unknown")))
    forms = cases.select("request_id", F.lower(collapse_ws(F.col("request"))).alias("_f"))
    repeats = forms.groupBy("_f").agg(F.count(F.lit(1)).alias("_n"))
    j = (cases.join(pages, "request_id", "left")
         .join(forms, "request_id").join(repeats, "_f"))
    issues = F.array_sort(F.filter(F.array(
        F.when(is_blank(F.col("expected_response")), "no_expected_response"),
        F.when(F.size("expected_retrieved_context") == 0, "no_expected_context"),
        F.when(F.coalesce("_unknown", F.lit(0)) > 0, "unknown_page"),
        F.when(F.col("_n") > 1, "repeated_request")), lambda x: x.isNotNull()))
    return j.select("request_id", issues.alias("issues")).withColumn(
        "usable", ~F.array_contains("issues", "no_expected_response")
        & ~F.array_contains("issues", "no_expected_context"))


def eval_coverage_of_traffic(cases: DataFrame, log: DataFrame) -> DataFrame:
    """For each eval question form: cases, distinct logged requests and
    clients that asked it."""
    forms = (cases.select(normal_question(F.col("request")).alias("request_norm"))
             .groupBy("request_norm").agg(F.count(F.lit(1)).alias("n_cases")))
    asked = (log.select("request_id", "client_id",
                        normal_question(F.col("question")).alias("request_norm"))
             .join(forms.select("request_norm"), "request_norm", "left_semi")
             .groupBy("request_norm").agg(F.countDistinct("request_id").alias("n_logged"),
                                          F.countDistinct("client_id").alias("n_clients")))
    return (forms.join(asked, "request_norm", "left")
            .select("request_norm", "n_cases",
                    F.coalesce("n_logged", F.lit(0)).cast("bigint").alias("n_logged"),
                    F.coalesce("n_clients", F.lit(0)).cast("bigint").alias("n_clients")))
