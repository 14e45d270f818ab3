"""Reviewer feedback: latest word per request, daily rates, agreement,
labelled examples and per-program quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragweave.functions.text import is_blank, token_list, trim_ws
from ragweave.operators.common import latest, one_per_key, ratio

FEEDBACK_COLS = ["feedback_id", "reviewer_id", "ts", "rating", "comment",
                 "corrected_response"]


def logged_requests(log: DataFrame) -> DataFrame:
    return one_per_key(log)


def split_known(feedback: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feedback naming a logged request, and the rest (for the quarantine)."""
    ids = log.select("request_id").distinct()
    return (feedback.join(ids, "request_id", "left_semi"),
            feedback.join(ids, "request_id", "left_anti"))


def latest_feedback(feedback: DataFrame) -> DataFrame:
    """Per request: the latest row (greatest ts, then feedback_id), the
    number of rows and whether ratings contradict each other."""
    last = latest(F.struct(*FEEDBACK_COLS), F.col("ts"), F.col("feedback_id"))
    return (feedback.groupBy("request_id").agg(
                last.alias("_l"),
                F.count(F.lit(1)).alias("n_feedback"),
                ((F.count_if(F.col("rating") == "positive") > 0)
                 & (F.count_if(F.col("rating") == "negative") > 0)).alias("conflicting"))
            .select("request_id", "_l.*", "n_feedback", "conflicting"))


def latest_rating(feedback: DataFrame) -> DataFrame:
    """Per request: the rating of its latest row with a non-null rating."""
    return (feedback.filter(F.col("rating").isNotNull())
            .groupBy("request_id")
            .agg(latest(F.col("rating"), F.col("ts"), F.col("feedback_id")).alias("rating")))


def without_double_submissions(feedback: DataFrame, seconds: int = 10) -> DataFrame:
    """Drop rows equal to an earlier row in request, reviewer, rating,
    comment and correction with ts at most ``seconds`` later."""
    same = ["request_id", "reviewer_id", "rating", "comment", "corrected_response"]
    w = Window.partitionBy(*same).orderBy("ts", "feedback_id")
    prev = F.lag("ts").over(w)
    gap = F.unix_micros(F.col("ts")) - F.unix_micros(prev)
    return (feedback.withColumn("_double", prev.isNotNull() & (gap <= seconds * 1_000_000))
            .filter(~F.col("_double")).drop("_double"))


def feedback_rates_daily(feedback: DataFrame, log: DataFrame) -> DataFrame:
    """Daily positive and negative counts per program, double submissions
    removed, for feedback that names a logged request."""
    programs = logged_requests(log).select("request_id", "program_id")
    counted = (without_double_submissions(feedback)
               .filter(F.col("rating").isNotNull())
               .join(programs, "request_id"))
    return (counted.groupBy(F.to_date("ts").alias("day"), "program_id").agg(
        F.count(F.lit(1)).alias("n_feedback"),
        F.count_if(F.col("rating") == "positive").alias("n_positive"),
        F.count_if(F.col("rating") == "negative").alias("n_negative"))
        .withColumn("positive_rate", ratio(F.col("n_positive"), F.col("n_feedback"))))


def reviewer_agreement(feedback: DataFrame) -> DataFrame:
    """Requests rated by two or more reviewers, and whether they agree."""
    per = (feedback.filter(F.col("rating").isNotNull())
           .groupBy("request_id", "reviewer_id")
           .agg(latest(F.col("rating"), F.col("ts"), F.col("feedback_id")).alias("rating")))
    return (per.groupBy("request_id").agg(
                F.count(F.lit(1)).alias("n_reviewers"),
                F.count_if(F.col("rating") == "positive").alias("n_positive"),
                F.count_if(F.col("rating") == "negative").alias("n_negative"),
                (F.countDistinct("rating") == 1).alias("agree"))
            .filter(F.col("n_reviewers") >= 2))


def mine_feedback_examples(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Labelled examples from the latest feedback of each logged request:
    corrected answers of negative ratings, accepted answers of positive."""
    reqs = logged_requests(log).select("request_id", "question", "response")
    last = latest_feedback(split_known(feedback, log)[0])
    j = reqs.join(last, "request_id")
    corrected = (F.col("rating") == "negative") & ~is_blank(F.col("corrected_response"))
    accepted = (F.col("rating") == "positive") & ~is_blank(F.col("response"))
    return (j.select(
                "request_id",
                trim_ws(F.col("question")).alias("question"),
                F.when(corrected, trim_ws(F.col("corrected_response")))
                .when(accepted, trim_ws(F.col("response"))).alias("response"),
                F.when(corrected, "corrected").when(accepted, "accepted").alias("label"),
                F.col("ts").alias("rated_at"))
            .filter(F.col("label").isNotNull() & (F.length("question") > 0)))


def program_quality_summary(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per program: requests, errors, rated requests, their latest ratings
    and mean latency."""
    reqs = logged_requests(log).select("request_id", "program_id", "status_code",
                                       "latency_ms")
    rated = latest_rating(feedback)
    return (reqs.join(rated, "request_id", "left").groupBy("program_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status_code") != 200).alias("n_errors"),
        F.count(F.col("rating")).alias("n_rated"),
        F.count_if(F.col("rating") == "positive").alias("n_positive"),
        F.count_if(F.col("rating") == "negative").alias("n_negative"),
        F.avg("latency_ms").alias("mean_latency_ms"))
        .withColumn("positive_rate", ratio(F.col("n_positive"), F.col("n_rated")))
        .select("program_id", "n_requests", "n_errors", "n_rated", "n_positive",
                "n_negative", "positive_rate", "mean_latency_ms"))


def negative_feedback_pages(log: DataFrame, feedback: DataFrame,
                            min_rated: int = 5) -> DataFrame:
    """Negative rate per page cited by at least ``min_rated`` rated requests."""
    reqs = logged_requests(log).select(
        "request_id", F.array_distinct(F.col("retrieved.doc_uri")).alias("uris"))
    rated = reqs.join(latest_rating(feedback), "request_id")
    return (rated.select("rating", F.explode("uris").alias("doc_uri"))
            .groupBy("doc_uri").agg(
                F.count(F.lit(1)).alias("n_rated"),
                F.count_if(F.col("rating") == "negative").alias("n_negative"))
            .filter(F.col("n_rated") >= min_rated)
            .withColumn("negative_rate", ratio(F.col("n_negative"), F.col("n_rated"))))


def token_f1(pairs: DataFrame, key: str, response: str, expected: str,
             threshold: float = 0.5) -> DataFrame:
    """Multiset token F1 between two text columns, per key.

    Tokens are counted per (key, token) on each side and joined on that
    pair, so long texts are spread over tasks instead of being compared as
    arrays in one row. F1 = 2 * common / (|response| + |expected|).
    """
    def counts(col):
        return (pairs.select(key, F.explode(token_list(F.col(col))).alias("_t"))
                .groupBy(key, "_t").agg(F.count(F.lit(1)).alias("_n")))
    r, e = counts(response), counts(expected)
    common = (r.join(e.withColumnRenamed("_n", "_m"), [key, "_t"])
              .groupBy(key).agg(F.sum(F.least("_n", "_m")).alias("_common")))
    sizes = pairs.select(key, F.size(token_list(F.col(response))).alias("_nr"),
                         F.size(token_list(F.col(expected))).alias("_ne"))
    f1 = F.when(F.col("_common") > 0,
                2.0 * F.col("_common") / (F.col("_nr") + F.col("_ne"))).otherwise(0.0)
    return (sizes.join(common, key, "left")
            .select(key, F.coalesce(f1, F.lit(0.0)).alias("f1"))
            .withColumn("verdict", F.when(F.col("f1") >= threshold, "YES").otherwise("NO"))
            .withColumn("passed", F.col("verdict") == "YES"))


def judge_token_f1(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Token-F1 verdict of each logged response against the reviewer's
    latest corrected answer."""
    reqs = (logged_requests(log).filter(F.col("response").isNotNull())
            .select("request_id", "response"))
    expected = (feedback.filter(F.col("corrected_response").isNotNull())
                .groupBy("request_id")
                .agg(latest(F.col("corrected_response"), F.col("ts"),
                            F.col("feedback_id")).alias("expected")))
    return token_f1(reqs.join(expected, "request_id"), "request_id",
                    "response", "expected")
