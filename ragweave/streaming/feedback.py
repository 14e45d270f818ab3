"""Feedback streams: latest feedback per request, and the interval join of
feedback to the logged requests it rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.operators.common import seconds_between
from ragweave.operators.feedback import FEEDBACK_COLS
from ragweave.session import stored
from ragweave.streaming.common import read_batches, run_available, write_batch

ROW = ("struct<feedback_id:bigint, reviewer_id:bigint, ts:timestamp, rating:string, comment:string, "
       "corrected_response:string>")
STATE_SCHEMA = f"request_id string, last {ROW}, n bigint, pos boolean, neg boolean"


def feedback_partials(batch: DataFrame) -> DataFrame:
    """Per request in one batch: latest row by (ts, feedback_id), count and
    rating flags. Partials merge with max, sum and or."""
    return batch.groupBy("request_id").agg(
        F.max_by(F.struct(*FEEDBACK_COLS), F.struct("ts", "feedback_id")).alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.coalesce(F.col("rating") == "positive", F.lit(False))).alias("pos"),
        F.bool_or(F.coalesce(F.col("rating") == "negative", F.lit(False))).alias("neg"))


def merge_feedback(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("request_id").agg(
        F.max_by("last", F.struct("last.ts", "last.feedback_id")).alias("last"),
        F.sum("n").alias("n_feedback"),
        (F.bool_or("pos") & F.bool_or("neg")).alias("conflicting"))
        .select("request_id", "last.*", "n_feedback", "conflicting"))


def upsert_feedback(stream: DataFrame, logged_ids: DataFrame, out: str) -> DataFrame:
    """Keep the latest feedback per logged request as feedback streams in;
    feedback for unknown requests goes to the quarantine, once per id."""
    spark = stream.sparkSession
    logged = logged_ids.select("request_id").distinct().withColumn("_logged", F.lit(True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # the log is far larger than a batch, so it is read and shuffled once for both outputs
        marked = stored(batch.join(logged, "request_id", "left"), "upsert_feedback")
        write_batch(marked.where("_logged is null").drop("_logged").dropDuplicates(["feedback_id"]),
                    f"{out}/quarantine", batch_id)
        write_batch(feedback_partials(marked.where("_logged")), f"{out}/state", batch_id)

    run_available(stream, f"{out}/_checkpoint", handle)
    return merge_feedback(read_batches(spark, f"{out}/state", STATE_SCHEMA).drop("batch"))


JOIN_SCHEMA = (
    "feedback_id bigint, request_id string, program_id bigint, rating string, delay_s double")


def interval_join(requests: DataFrame, feedback: DataFrame, out: str, days: int = 7,
                  watermark: str = "3650 days") -> DataFrame:
    """Stream-stream join of feedback to the request it rates, when the
    feedback comes at most ``days`` after the request. Rows later than
    ``watermark`` would be dropped; ten years keep every row, at the price of
    state that grows with the log. A shorter one bounds the state where files
    are known to arrive in time order."""
    spark = requests.sparkSession
    r = (requests.withWatermark("ts", watermark)
         .dropDuplicatesWithinWatermark(["request_id"])
         .select(F.col("request_id").alias("r_id"), F.col("ts").alias("r_ts"), "program_id"))
    f = feedback.withWatermark("ts", watermark).select("feedback_id", "request_id", "ts", "rating")
    j = f.join(r, F.expr(f"request_id = r_id AND ts >= r_ts AND ts <= r_ts + INTERVAL {days} DAYS"))
    rows = j.select("feedback_id", "request_id", "program_id", "rating",
                    seconds_between(F.col("ts"), F.col("r_ts")).alias("delay_s"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/joined", batch_id)

    run_available(rows, f"{out}/_checkpoint", handle)
    return read_batches(spark, f"{out}/joined", JOIN_SCHEMA).drop("batch").dropDuplicates(["feedback_id"])
