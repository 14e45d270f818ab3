"""Reviewer feedback jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragweave.operators import feedback as FB
from ragweave.plans.sqltext import blank, tokens, trim
from ragweave.session import read_table, run_dir

LOG = "(SELECT DISTINCT ON (request_id) * FROM request_log)"
KNOWN = f"(SELECT * FROM review_feedback WHERE request_id IN (SELECT request_id FROM request_log))"


def _tables(spark, d):
    return read_table(spark, d, "request_log"), read_table(spark, d, "review_feedback")


LATEST_FEEDBACK_PER_REQUEST_SQL = f"""
WITH k AS ({KNOWN})
SELECT request_id, feedback_id, reviewer_id, ts, rating, comment, corrected_response,
       count(*) OVER (PARTITION BY request_id) AS n_feedback,
       coalesce(bool_or(rating = 'positive') OVER (PARTITION BY request_id), false)
         AND coalesce(bool_or(rating = 'negative') OVER (PARTITION BY request_id), false) AS conflicting
FROM k QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, feedback_id DESC) = 1
"""


def latest_feedback_per_request(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Latest feedback per logged request; feedback for unknown requests is
    written to a quarantine table."""
    log, fb = _tables(spark, tables_dir)
    known, unknown = FB.split_known(fb, log)
    out = out_dir or run_dir(spark, "latest_feedback_per_request")
    unknown.write.mode("overwrite").parquet(f"{out}/quarantine")
    return FB.latest_feedback(known)


FEEDBACK_RATES_DAILY_SQL = f"""
WITH f AS (
  SELECT request_id, ts AS fts, rating,
         lag(ts) OVER (PARTITION BY request_id, reviewer_id, rating, comment, corrected_response
                       ORDER BY ts, feedback_id) AS prev
  FROM review_feedback),
c AS (SELECT f.fts, f.rating, f.prev, l.program_id FROM f JOIN {LOG} l USING (request_id)
      WHERE f.rating IS NOT NULL AND NOT (prev IS NOT NULL AND epoch_us(fts) - epoch_us(prev) <= 10000000))
SELECT CAST(fts AS DATE) AS day, program_id, count(*) AS n_feedback,
       count(*) FILTER (WHERE rating = 'positive') AS n_positive,
       count(*) FILTER (WHERE rating = 'negative') AS n_negative,
       count(*) FILTER (WHERE rating = 'positive') / count(*) AS positive_rate
FROM c GROUP BY 1, 2
"""


def feedback_rates_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily feedback counts per program without double submissions."""
    log, fb = _tables(spark, tables_dir)
    return FB.feedback_rates_daily(fb, log)


REVIEWER_AGREEMENT_SQL = """
WITH r AS (SELECT request_id, reviewer_id, arg_max(rating, (ts, feedback_id)) AS rating
           FROM review_feedback WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT request_id, count(*) AS n_reviewers,
       count(*) FILTER (WHERE rating = 'positive') AS n_positive,
       count(*) FILTER (WHERE rating = 'negative') AS n_negative,
       count(DISTINCT rating) = 1 AS agree
FROM r GROUP BY request_id HAVING count(*) >= 2
"""


def reviewer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement between reviewers of the same answer."""
    return FB.reviewer_agreement(read_table(spark, tables_dir, "review_feedback"))


MINE_FEEDBACK_EXAMPLES_SQL = f"""
WITH last AS (SELECT request_id, rating, corrected_response AS corrected, ts FROM {KNOWN}
              QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, feedback_id DESC) = 1),
j AS (SELECT l.request_id, {trim('l.question')} AS question, l.response, f.rating, f.corrected, f.ts
      FROM {LOG} l JOIN last f USING (request_id))
SELECT request_id, question,
       CASE WHEN rating = 'negative' AND NOT {blank('corrected')} THEN {trim('corrected')}
            WHEN rating = 'positive' AND NOT {blank('response')} THEN {trim('response')} END AS response,
       CASE WHEN rating = 'negative' AND NOT {blank('corrected')} THEN 'corrected'
            WHEN rating = 'positive' AND NOT {blank('response')} THEN 'accepted' END AS label,
       ts AS rated_at
FROM j WHERE label IS NOT NULL AND length(question) > 0
"""


def mine_feedback_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled examples from logged answers and their latest feedback."""
    log, fb = _tables(spark, tables_dir)
    return FB.mine_feedback_examples(log, fb)


PROGRAM_QUALITY_SUMMARY_SQL = f"""
WITH r AS (SELECT request_id, arg_max(rating, (ts, feedback_id)) AS rating
           FROM review_feedback WHERE rating IS NOT NULL GROUP BY 1)
SELECT program_id, count(*) AS n_requests, count(*) FILTER (WHERE status_code <> 200) AS n_errors,
       count(r.rating) AS n_rated, count(*) FILTER (WHERE r.rating = 'positive') AS n_positive,
       count(*) FILTER (WHERE r.rating = 'negative') AS n_negative,
       CASE WHEN count(r.rating) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE r.rating = 'positive') / count(r.rating) END AS positive_rate,
       avg(latency_ms) AS mean_latency_ms
FROM {LOG} l LEFT JOIN r USING (request_id) GROUP BY program_id
"""


def program_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feedback and reliability per deployed program."""
    log, fb = _tables(spark, tables_dir)
    return FB.program_quality_summary(log, fb)


NEGATIVE_FEEDBACK_PAGES_SQL = f"""
WITH r AS (SELECT request_id, arg_max(rating, (ts, feedback_id)) AS rating
           FROM review_feedback WHERE rating IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT l.request_id, u.doc_uri, r.rating
      FROM {LOG} l JOIN r USING (request_id), LATERAL (SELECT unnest(l.retrieved) AS x) t,
           LATERAL (SELECT t.x.doc_uri AS doc_uri) u)
SELECT doc_uri, count(*) AS n_rated, count(*) FILTER (WHERE rating = 'negative') AS n_negative,
       count(*) FILTER (WHERE rating = 'negative') / count(*) AS negative_rate
FROM p GROUP BY doc_uri HAVING count(*) >= 5
"""


def negative_feedback_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative rate per page cited by at least five rated requests."""
    log, fb = _tables(spark, tables_dir)
    return FB.negative_feedback_pages(log, fb, min_rated=5)


JUDGE_TOKEN_F1_SQL = f"""
WITH e AS (SELECT request_id, arg_max(corrected_response, (ts, feedback_id)) AS expected
           FROM review_feedback WHERE corrected_response IS NOT NULL GROUP BY 1),
j AS (SELECT request_id, {tokens('response')} AS rt, {tokens('expected')} AS et
      FROM {LOG} l JOIN e USING (request_id) WHERE response IS NOT NULL),
rc AS (SELECT request_id, t, count(*) AS n FROM (SELECT request_id, unnest(rt) AS t FROM j) GROUP BY 1, 2),
ec AS (SELECT request_id, t, count(*) AS n FROM (SELECT request_id, unnest(et) AS t FROM j) GROUP BY 1, 2),
c AS (SELECT request_id, sum(least(rc.n, ec.n)) AS common FROM rc JOIN ec USING (request_id, t) GROUP BY 1),
s AS (SELECT j.request_id, coalesce(c.common, 0) AS common, len(rt) AS nr, len(et) AS ne
      FROM j LEFT JOIN c USING (request_id))
SELECT request_id, CASE WHEN common > 0 THEN 2.0 * common / (nr + ne) ELSE 0.0 END AS f1,
       CASE WHEN common > 0 AND 2.0 * common / (nr + ne) >= 0.5 THEN 'YES' ELSE 'NO' END AS verdict,
       (common > 0 AND 2.0 * common / (nr + ne) >= 0.5) AS passed
FROM s
"""


def judge_token_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-F1 verdicts of logged answers against corrected answers."""
    log, fb = _tables(spark, tables_dir)
    return FB.judge_token_f1(log, fb)
