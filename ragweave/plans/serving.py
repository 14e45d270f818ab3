"""Serving reports over the request log and the chat request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragweave.operators import serving as S
from ragweave.plans.sqltext import qnorm
from ragweave.session import read_table

LOG = "(SELECT DISTINCT ON (request_id) * FROM request_log)"


def _log(spark, d):
    return read_table(spark, d, "request_log")


# Daily usage per program with nearest-rank latency percentiles.
DAILY_ENDPOINT_USAGE_SQL = f"""
WITH x AS (
  SELECT CAST(ts AS DATE) AS day, program_id, client_id, status_code, latency_ms,
         coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0) AS tok,
         row_number() OVER (PARTITION BY CAST(ts AS DATE), program_id ORDER BY latency_ms) AS pos,
         count(*) OVER (PARTITION BY CAST(ts AS DATE), program_id) AS n
  FROM {LOG})
SELECT day, program_id, count(*) AS n_requests, count(DISTINCT client_id) AS n_clients,
       count(*) FILTER (WHERE status_code <> 200) AS n_errors,
       count(*) FILTER (WHERE status_code = 429) AS n_rate_limited,
       max(latency_ms) FILTER (WHERE pos = CAST(ceil(n * 0.5) AS BIGINT)) AS p50_latency_ms,
       max(latency_ms) FILTER (WHERE pos = CAST(ceil(n * 0.95) AS BIGINT)) AS p95_latency_ms,
       sum(tok) AS total_tokens
FROM x GROUP BY day, program_id
"""


def daily_endpoint_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily serving report per program."""
    return S.daily_endpoint_usage(_log(spark, tables_dir))


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles per program, one pass."""
    return S.latency_quantiles_approx(_log(spark, tables_dir))


def distinct_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clients per day."""
    return S.distinct_clients_approx(_log(spark, tables_dir))


# The twenty most asked question forms.
TOP_QUESTIONS_SQL = f"""
WITH f AS (SELECT {qnorm('question')} AS question_norm, client_id, status_code FROM {LOG}),
g AS (SELECT question_norm, count(*) AS n_requests, count(DISTINCT client_id) AS n_clients,
             count(*) FILTER (WHERE status_code <> 200) AS n_failed
      FROM f WHERE question_norm <> '' GROUP BY question_norm)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, question_norm) AS INTEGER) AS rank,
       question_norm, n_requests, n_clients, n_failed
FROM g ORDER BY n_requests DESC, question_norm LIMIT 20
"""


def top_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most asked normalised questions."""
    return S.top_questions(_log(spark, tables_dir), k=20)


# Question forms asked in at least 0.5% of distinct requests.
FREQUENT_QUESTIONS_SQL = f"""
WITH f AS (SELECT {qnorm('question')} AS question_norm FROM {LOG}),
n AS (SELECT count(*) AS total FROM f)
SELECT question_norm, count(*) AS n_requests FROM f, n
WHERE question_norm <> '' GROUP BY question_norm, total
HAVING count(*) >= 0.005 * total
"""


def frequent_questions_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions asked in at least half a percent of requests."""
    return S.frequent_questions(_log(spark, tables_dir), min_share=0.005)


CLIENT_TRAFFIC_SHARE_SQL = f"""
WITH g AS (SELECT client_id, count(*) AS n_requests,
                  count(*) FILTER (WHERE status_code <> 200) AS n_errors,
                  min(ts) AS first_ts, max(ts) AS last_ts FROM {LOG} GROUP BY client_id)
SELECT client_id, n_requests, n_requests / sum(n_requests) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n_requests DESC, client_id) AS INTEGER) AS rank,
       n_errors, first_ts, last_ts FROM g
"""


def client_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and traffic share per client."""
    return S.client_traffic_share(_log(spark, tables_dir))


TOKEN_USAGE_DAILY_SQL = f"""
SELECT CAST(ts AS DATE) AS day, client_id, count(*) AS n_requests,
       sum(coalesce(prompt_tokens, 0)) AS prompt_tokens,
       sum(coalesce(completion_tokens, 0)) AS completion_tokens,
       count(*) FILTER (WHERE status_code <> 200) AS n_failed
FROM {LOG} GROUP BY ALL
"""


def token_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily token use per client."""
    return S.token_usage_daily(_log(spark, tables_dir))


ERROR_RATE_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, CAST(ts AS TIMESTAMP)) AS window_start,
       count(*) AS n_requests, count(*) FILTER (WHERE status_code <> 200) AS n_errors,
       n_errors / n_requests AS error_rate,
       (n_errors / n_requests >= 0.2 AND n_requests >= 10) AS alert
FROM {LOG} GROUP BY 1
"""


def error_rate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen-minute error rates with alerts."""
    return S.error_rate_windows(_log(spark, tables_dir))


LATE_ARRIVALS_REPORT_SQL = """
WITH f AS (SELECT DISTINCT ON (request_id) * FROM chat_requests ORDER BY request_id, received_at),
d AS (SELECT CAST(sent_at AS DATE) AS day,
             (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM f)
SELECT day, count(*) AS n_requests, count(*) FILTER (WHERE delay > 600) AS n_late,
       count(*) FILTER (WHERE delay > 86400) AS n_very_late,
       count(*) FILTER (WHERE delay < 0) AS n_negative, max(delay) AS max_delay_s
FROM d GROUP BY day
"""


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late requests reach the endpoint, per send day."""
    return S.late_arrivals_report(read_table(spark, tables_dir, "chat_requests"))


HOT_PAGES_SQL = f"""
WITH c AS (SELECT request_id, r.doc_uri AS doc_uri, min(r.rank) AS best_rank
           FROM (SELECT request_id, unnest(retrieved) AS r FROM {LOG}) GROUP BY 1, 2),
g AS (SELECT doc_uri, count(*) AS n_requests, count(*) FILTER (WHERE best_rank = 1) AS n_top1,
             CAST(min(best_rank) AS INTEGER) AS best_rank FROM c GROUP BY doc_uri)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, doc_uri) AS INTEGER) AS rank,
       doc_uri, n_requests, n_top1, best_rank
FROM g ORDER BY n_requests DESC, doc_uri LIMIT 20
"""


def hot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most cited pages."""
    return S.hot_pages(_log(spark, tables_dir), k=20)
