"""Execution traces: spans from answers, integrity checks and step timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.operators.common import millis_between, nearest_rank, one_per_key


def spans_from_answers(answers: DataFrame) -> DataFrame:
    """Six spans per answered request: root > retrieve, predict >
    format, lm, parse. Inputs and outputs are JSON text; failed requests
    mark root, predict and lm as ERROR."""
    a = one_per_key(answers)
    uris = F.transform(F.array_sort(F.coalesce(
        F.col("retrieved"), F.array().cast("array<struct<rank:int,doc_uri:string,score:double>>"))),
        lambda r: r["doc_uri"])
    failed = F.col("status_code") != 200
    err = F.when(failed, "ERROR").otherwise("OK")

    def span(name, parent, status, inputs, outputs):
        return F.struct(F.lit(name).alias("name"),
                        F.lit(parent).cast("string").alias("parent_name"),
                        status.alias("status"),
                        F.to_json(inputs).alias("inputs"),
                        F.to_json(outputs).alias("outputs"))

    q = F.struct(F.col("question").alias("question"))
    spans = F.array(
        span("root", None, err, q, F.struct(F.col("response").alias("response"))),
        span("retrieve", "root", F.lit("OK"), q, F.struct(uris.alias("doc_uris"))),
        span("predict", "root", err,
             F.struct(F.col("question").alias("question"), uris.alias("context")),
             F.struct(F.col("response").alias("response"))),
        span("format", "predict", F.lit("OK"), q,
             F.struct(F.col("prompt_tokens").alias("prompt_tokens"))),
        span("lm", "predict", err,
             F.struct(F.col("prompt_tokens").alias("prompt_tokens")),
             F.struct(F.col("completion_tokens").alias("completion_tokens"),
                      F.col("error").alias("error"))),
        span("parse", "predict", F.lit("OK"),
             F.struct(F.col("completion_tokens").alias("completion_tokens")),
             F.struct(F.col("response").alias("response"))),
    )
    return (a.select(F.col("request_id").alias("trace_id"), F.inline(spans))
            .select("trace_id", "name", "parent_name", "status", "inputs", "outputs"))


def trace_integrity(spans: DataFrame) -> DataFrame:
    """Traces with structural problems and the sorted list of issues."""
    s = spans.select("trace_id", "span_id", "parent_span_id", "start_ts", "end_ts")
    p = s.select("trace_id", F.col("span_id").alias("parent_span_id"),
                 F.col("start_ts").alias("p_start"), F.col("end_ts").alias("p_end"),
                 F.lit(True).alias("_has_parent"))
    j = s.join(p, ["trace_id", "parent_span_id"], "left")
    per = j.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("n_spans"),
        F.count_if(F.col("parent_span_id").isNull()).alias("_roots"),
        F.count_if(F.col("parent_span_id").isNotNull()
                   & F.col("_has_parent").isNull()).alias("_missing"),
        F.count_if(F.col("end_ts").isNull()).alias("_open"),
        F.count_if(F.col("end_ts") < F.col("start_ts")).alias("_neg"),
        F.count_if((F.col("start_ts") < F.col("p_start"))
                   | (F.col("end_ts") > F.col("p_end"))).alias("_outside"))
    issues = F.array_sort(F.filter(F.array(
        F.when(F.col("_roots") == 0, "no_root"),
        F.when(F.col("_roots") > 1, "many_roots"),
        F.when(F.col("_missing") > 0, "missing_parent"),
        F.when(F.col("_open") > 0, "unfinished"),
        F.when(F.col("_neg") > 0, "ends_before_start"),
        F.when(F.col("_outside") > 0, "outside_parent")), lambda x: x.isNotNull()))
    return (per.select("trace_id", "n_spans", issues.alias("issues"))
            .filter(F.size("issues") > 0))


def trace_slowest_step(spans: DataFrame) -> DataFrame:
    """Per finished trace: total time, slowest step and model-call share."""
    d = spans.withColumn("dur", millis_between(F.col("end_ts"), F.col("start_ts")))
    root = F.col("parent_span_id").isNull()
    per = d.groupBy("trace_id").agg(
        F.count_if(root).alias("_roots"),
        F.max(F.when(root, F.col("dur"))).alias("total_ms"),
        F.min(F.when(~root & F.col("dur").isNotNull(),
                     F.struct((-F.col("dur")).alias("neg"), F.col("name").alias("name"))))
        .alias("_slow"),
        F.sum(F.when(F.col("name") == "lm.call", F.col("dur"))).alias("_lm"))
    return (per.filter((F.col("_roots") == 1) & F.col("total_ms").isNotNull())
            .select("trace_id", "total_ms",
                    F.col("_slow.name").alias("slowest_step"),
                    (-F.col("_slow.neg")).alias("slowest_ms"),
                    F.when(F.col("total_ms") == 0, F.lit(None).cast("double"))
                    .otherwise(F.coalesce(F.col("_lm"), F.lit(0.0)) / F.col("total_ms"))
                    .alias("lm_share")))


def trace_step_latency(spans: DataFrame) -> DataFrame:
    """Per step name: spans, errors, open spans, mean and p95 duration."""
    d = spans.withColumn("dur", millis_between(F.col("end_ts"), F.col("start_ts")))
    base = d.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_spans"),
        F.count_if(F.col("status") == "ERROR").alias("n_errors"),
        F.count_if(F.col("dur").isNull()).alias("n_open"),
        F.avg("dur").alias("mean_ms"))
    p95 = nearest_rank(d, ["name"], "dur", {"p95_ms": "0.95"})
    return (base.join(p95, "name", "left")
            .select("name", "n_spans", "n_errors", "n_open", "mean_ms", "p95_ms"))
