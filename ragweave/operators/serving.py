"""Serving-log analytics over the endpoint's request log and request stream.

The log may hold copies of a row under one request_id; every report first
collapses them (one shuffle on request_id) and then aggregates with
map-side combine. Counts that only need distinct request ids use
``countDistinct`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.functions.text import collapse_ws, normal_question, token_set
from ragweave.operators.common import (earliest, nearest_rank, one_per_key,
                                       ratio, seconds_between, top_n)


def failed():
    """A request that did not succeed."""
    return F.col("status_code") != 200


def daily_endpoint_usage(log: DataFrame) -> DataFrame:
    """Per UTC day and program: requests, clients, errors, rate limits,
    nearest-rank p50/p95 latency and total tokens."""
    reqs = one_per_key(log).withColumn("day", F.to_date("ts"))
    keys = ["day", "program_id"]
    base = reqs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("client_id").alias("n_clients"),
        F.count_if(failed()).alias("n_errors"),
        F.count_if(F.col("status_code") == 429).alias("n_rate_limited"),
        F.sum(F.coalesce("prompt_tokens", F.lit(0))
              + F.coalesce("completion_tokens", F.lit(0))).cast("bigint")
        .alias("total_tokens"))
    pct = nearest_rank(reqs, keys, "latency_ms",
                       {"p50_latency_ms": "0.5", "p95_latency_ms": "0.95"})
    return (base.join(pct, [base.day.eqNullSafe(pct.day),
                            base.program_id.eqNullSafe(pct.program_id)], "left")
            .select(base.day, base.program_id, "n_requests", "n_clients",
                    "n_errors", "n_rate_limited",
                    F.col("p50_latency_ms").cast("bigint").alias("p50_latency_ms"),
                    F.col("p95_latency_ms").cast("bigint").alias("p95_latency_ms"),
                    "total_tokens"))


def latency_quantiles_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 latency per program in one aggregation pass.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (rank
    error at most n / accuracy), so no group is ever sorted.
    """
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (one_per_key(log).groupBy("program_id")
            .agg(F.count(F.lit(1)).alias("n_requests"), q.alias("_q"))
            .select("program_id", "n_requests",
                    F.col("_q")[0].cast("bigint").alias("p50_latency_ms"),
                    F.col("_q")[1].cast("bigint").alias("p90_latency_ms"),
                    F.col("_q")[2].cast("bigint").alias("p99_latency_ms")))


def distinct_clients_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct clients per day from a HyperLogLog++ sketch; exact request
    count alongside."""
    return (log.withColumn("day", F.to_date("ts")).groupBy("day").agg(
        F.countDistinct("request_id").alias("n_requests"),
        F.approx_count_distinct("client_id", rsd).alias("approx_clients")))


def question_forms(log: DataFrame) -> DataFrame:
    """Distinct requests with the normal form of their question."""
    return (one_per_key(log)
            .withColumn("question_norm", normal_question(F.col("question"))))


def top_questions(log: DataFrame, k: int = 20) -> DataFrame:
    """The k most asked normalised questions with clients and failures."""
    forms = (question_forms(log).filter(F.col("question_norm") != "")
             .groupBy("question_norm").agg(
                 F.count(F.lit(1)).alias("n_requests"),
                 F.countDistinct("client_id").alias("n_clients"),
                 F.count_if(failed()).alias("n_failed")))
    ranked = top_n(forms, k, [F.col("n_requests").desc(),
                              F.col("question_norm").asc()])
    return ranked.select(F.col("rank").cast("int"), "question_norm",
                         "n_requests", "n_clients", "n_failed")


def frequent_questions(log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Every normalised question asked in at least ``min_share`` of all
    distinct requests, with its count.

    Counts come from a combining aggregation, which is one pass with
    map-side partial counts; the counts it reports are exact, which meets
    any error bound an approximate heavy-hitter sketch would be held to.
    """
    forms = question_forms(log)
    total = forms.select(F.count(F.lit(1))).scalar()
    return (forms.filter(F.col("question_norm") != "")
            .groupBy("question_norm").agg(F.count(F.lit(1)).alias("n_requests"))
            .filter(F.col("n_requests") >= F.lit(min_share) * total))


def client_traffic_share(log: DataFrame) -> DataFrame:
    """Requests per client, share of all requests and rank by volume."""
    per = (one_per_key(log).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(failed()).alias("n_errors"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    total = per.select(F.sum("n_requests")).scalar()
    from pyspark.sql import Window
    w = Window.orderBy(F.col("n_requests").desc(), F.col("client_id").asc())
    return per.select("client_id", "n_requests",
                      ratio(F.col("n_requests"), total).alias("share"),
                      F.row_number().over(w).cast("int").alias("rank"),
                      "n_errors", "first_ts", "last_ts")


def token_usage_daily(log: DataFrame) -> DataFrame:
    """Daily token use per client."""
    return (one_per_key(log).withColumn("day", F.to_date("ts"))
            .groupBy("day", "client_id").agg(
                F.count(F.lit(1)).alias("n_requests"),
                F.sum(F.coalesce("prompt_tokens", F.lit(0))).cast("bigint")
                .alias("prompt_tokens"),
                F.sum(F.coalesce("completion_tokens", F.lit(0))).cast("bigint")
                .alias("completion_tokens"),
                F.count_if(failed()).alias("n_failed")))


def error_rate_windows(log: DataFrame, minutes: int = 15,
                       alert_rate: float = 0.2, min_requests: int = 10) -> DataFrame:
    """Tumbling-window error rates with an alert flag."""
    return (one_per_key(log)
            .groupBy(F.window("ts", f"{minutes} minutes").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(failed()).alias("n_errors"))
            .withColumn("error_rate", ratio(F.col("n_errors"), F.col("n_requests")))
            .withColumn("alert", (F.col("error_rate") >= alert_rate)
                        & (F.col("n_requests") >= min_requests)))


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest-received row, with the number
    of deliveries (``min_by`` over the arrival time, combined map-side)."""
    cols = [c for c in requests.columns if c != "request_id"]
    return (requests.groupBy("request_id").agg(
                earliest(F.struct(*cols), F.col("received_at")).alias("_r"),
                F.count(F.lit(1)).alias("n_deliveries"))
            .select("request_id", "_r.*", "n_deliveries"))


def late_arrivals_report(requests: DataFrame) -> DataFrame:
    """Per UTC send day: requests, late (>10 min), very late (>1 day),
    negative delays and the worst delay in seconds."""
    first = first_arrivals(requests).withColumn(
        "delay", seconds_between(F.col("received_at"), F.col("sent_at")))
    return (first.groupBy(F.to_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("delay") > 600).alias("n_late"),
        F.count_if(F.col("delay") > 86_400).alias("n_very_late"),
        F.count_if(F.col("delay") < 0).alias("n_negative"),
        F.max("delay").alias("max_delay_s")))


def citations(log: DataFrame) -> DataFrame:
    """One row per (request, cited page): best rank, rank-1 flag, ts."""
    return (one_per_key(log)
            .select("request_id", "ts", "program_id", F.explode("retrieved").alias("r"))
            .groupBy("request_id", F.col("r.doc_uri").alias("doc_uri"))
            .agg(F.min("r.rank").alias("best_rank"),
                 F.max("ts").alias("ts"), F.first("program_id").alias("program_id")))


def hot_pages(log: DataFrame, k: int = 20) -> DataFrame:
    """The k pages cited by the most requests."""
    per = citations(log).groupBy("doc_uri").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("best_rank") == 1).alias("n_top1"),
        F.min("best_rank").cast("int").alias("best_rank"))
    ranked = top_n(per, k, [F.col("n_requests").desc(), F.col("doc_uri").asc()])
    return ranked.select(F.col("rank").cast("int"), "doc_uri", "n_requests",
                         "n_top1", "best_rank")


def uncited_pages(log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Sources of the chunk table that no logged answer retrieved."""
    cited = (log.select(F.explode("retrieved.doc_uri").alias("source"))
             .filter(F.col("source").isNotNull()).distinct())
    return (chunks.filter(F.col("source").isNotNull())
            .groupBy("source").agg(F.count(F.lit(1)).alias("n_chunks"))
            .join(cited, "source", "left_anti"))


def stale_citations(log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Cited pages that are no longer sources of the chunk table."""
    sources = (chunks.select(F.col("source").alias("doc_uri"))
               .filter(F.col("doc_uri").isNotNull()).distinct())
    return (citations(log).filter(F.col("doc_uri").isNotNull())
            .join(sources, "doc_uri", "left_anti")
            .groupBy("doc_uri").agg(F.count(F.lit(1)).alias("n_requests"),
                                    F.max("ts").alias("last_cited")))


def retrieval_query_form(text) -> F.Column:
    """Question form used to re-run retrieval: trimmed, lower-cased and
    white space collapsed."""
    return F.lower(collapse_ws(text))


def retrieval_drift(log: DataFrame, current_hits: DataFrame) -> DataFrame:
    """Overlap between the pages an answer was given and the pages today's
    retrieval returns for the same question, per program."""
    reqs = (one_per_key(log)
            .filter((F.col("status_code") == 200) & (F.size("retrieved") > 0))
            .select("request_id", "program_id",
                    retrieval_query_form(F.col("question")).alias("question"),
                    F.array_distinct(F.filter(F.col("retrieved.doc_uri"),
                                              lambda u: u.isNotNull())).alias("logged")))
    current = current_hits.groupBy("question").agg(
        F.collect_set("source").alias("current"))
    j = reqs.join(current, "question", "left")
    overlap = ratio(F.size(F.array_intersect(
        "logged", F.coalesce("current", F.array().cast("array<string>")))),
        F.size("logged"))
    return (j.withColumn("overlap", F.coalesce(overlap, F.lit(0.0)))
            .groupBy("program_id").agg(
                F.count(F.lit(1)).alias("n_requests"),
                F.avg("overlap").alias("mean_overlap"),
                F.count_if(F.col("overlap") == 0).alias("n_zero_overlap")))


def answer_grounding(log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Share of each answered request's distinct response tokens that occur
    in the current chunks of the pages it cited.

    Each cited page meets the request's tokens as one row, so that rows grow
    with citations, not with citations times tokens; adaptive execution splits a
    page cited by very many requests. Requests whose pages are all gone score 0.
    """
    answered = (one_per_key(log)
                .filter((F.col("status_code") == 200) & F.col("response").isNotNull())
                .select("request_id", "program_id", token_set(F.col("response")).alias("_t")))
    pages = (citations(log).filter(F.col("doc_uri").isNotNull())
             .select("request_id", "doc_uri"))
    page_tokens = (chunks.select(F.col("source").alias("doc_uri"),
                                 F.explode(token_set(F.col("page_content"))).alias("token"))
                   .filter(F.col("doc_uri").isNotNull())
                   .groupBy("doc_uri").agg(F.collect_set("token").alias("_p")))
    grounded = (answered.select("request_id", "_t").join(pages, "request_id")
                .join(page_tokens, "doc_uri")
                .select("request_id", F.array_intersect("_t", "_p").alias("_g"))
                .groupBy("request_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("_g"))))
                                           .cast("bigint").alias("n_grounded")))
    return (answered.join(grounded, "request_id", "left")
            .select("request_id", "program_id", F.size("_t").alias("n_tokens"),
                    F.coalesce("n_grounded", F.lit(0)).alias("n_grounded"))
            .withColumn("grounded_share", ratio(F.col("n_grounded"), F.col("n_tokens"))))
