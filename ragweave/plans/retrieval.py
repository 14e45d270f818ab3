"""Retrieval jobs over the document corpus and the chunk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragweave.functions.text import normal_question
from ragweave.functions.text import token_set as tokens
from ragweave.operators import serving as SV
from ragweave.operators.corpus import chunk_documents
from ragweave.operators.retrieval import collect_context as nest_context
from ragweave.operators.retrieval import similarity_search, text_topk
from ragweave.plans.corpus import CHUNK_TABLE_SQL, CURRENT_CHUNKS_SQL, chunk_table, current_chunks
from ragweave.plans.sqltext import collapse, token_set, topk, trim
from ragweave.session import checkpoint, read_table

# Cutting documents into 1000-character chunks overlapping by 200.
CHUNK_DOCUMENTS_SQL = """
WITH d AS (
  SELECT doc_id, text, length(text) AS n FROM documents
  WHERE text IS NOT NULL AND length(text) > 0
)
SELECT doc_id, CAST(p AS INTEGER) AS chunk_no,
       CAST(doc_id AS VARCHAR) || ':' || CAST(p AS VARCHAR) AS unique_chunk_index,
       CAST(p * 800 AS INTEGER) AS start_char,
       substr(text, CAST(p * 800 + 1 AS BIGINT), 1000) AS chunk_text
FROM d, LATERAL (SELECT unnest(range(0, CAST(greatest(0, ceil((n - 1000) / 800.0)) AS BIGINT) + 1)) AS p)
"""


def chunk_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into overlapping 1000-character chunks."""
    docs = read_table(spark, tables_dir, "documents")
    return chunk_documents(docs.repartition(spark.sparkContext.defaultParallelism),
                           size=1000, overlap=200)


# Top-5 chunks per benchmark passage by token-set cosine.
RETRIEVE_TOPK_BENCHMARK_SQL = """
WITH RECURSIVE d AS (
  SELECT doc_id, text, length(text) AS n FROM documents
  WHERE text IS NOT NULL AND length(text) > 0
), chunks AS (
  SELECT doc_id, CAST(p AS INTEGER) AS chunk_no, substr(text, CAST(p * 800 + 1 AS BIGINT), 1000) AS chunk_text
  FROM d, LATERAL (SELECT unnest(range(0, CAST(greatest(0, ceil((n - 1000) / 800.0)) AS BIGINT) + 1)) AS p)
), ct AS (
  SELECT doc_id, chunk_no, list_distinct(regexp_extract_all(lower(chunk_text), '[\\p{L}\\p{N}]+')) AS t FROM chunks
), qt AS (
  SELECT item_id, list_distinct(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+')) AS t FROM benchmark
), cp AS (SELECT doc_id, chunk_no, len(t) AS n, unnest(t) AS tok FROM ct),
qp AS (SELECT item_id, len(t) AS n, unnest(t) AS tok FROM qt),
pairs AS (
  SELECT item_id, doc_id, chunk_no,
         round(count(*) / sqrt(CAST(any_value(qp.n) AS DOUBLE) * any_value(cp.n)), 6) AS score
  FROM qp JOIN cp USING (tok) GROUP BY item_id, doc_id, chunk_no
), fill AS (
  SELECT doc_id, chunk_no FROM chunks ORDER BY doc_id, chunk_no LIMIT 5
), cand AS (
  SELECT item_id, doc_id, chunk_no, max(score) AS score FROM (
    SELECT * FROM pairs
    UNION ALL SELECT item_id, doc_id, chunk_no, 0.0 FROM qt, fill
  ) GROUP BY item_id, doc_id, chunk_no
), ranked AS (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id, chunk_no) AS INTEGER) AS rank,
         doc_id, chunk_no, score FROM cand
)
SELECT * FROM ranked WHERE rank <= 5
"""


def retrieve_topk_benchmark(spark: SparkSession, tables_dir: str,
                            k: int = 5) -> DataFrame:
    """Exact top-k document chunks for every benchmark passage."""
    chunks = chunk_documents_job(spark, tables_dir)
    bench = read_table(spark, tables_dir, "benchmark")
    return text_topk(bench, chunks, k, qid="item_id", q_text="text",
                     doc_keys=["doc_id", "chunk_no"], d_text="chunk_text")


# ---------------------------------------------------------------------------
# Retrieval over the chunk table and its current version.

SMOKE_QUERY = "streaming checkpoint restart"

SIMILARITY_SEARCH_SMOKE_SQL = f"""
WITH q AS (SELECT 1 AS qid, '{SMOKE_QUERY}' AS text),
c AS ({CHUNK_TABLE_SQL}),
h AS {topk('q', 'qid', 'text', 'c', ['unique_chunk_index'], 'page_content', 5)}
SELECT h.rank, h.unique_chunk_index, c.page_content, h.score FROM h JOIN c USING (unique_chunk_index)
"""


def similarity_search_smoke(spark: SparkSession, tables_dir: str,
                            query_text: str = SMOKE_QUERY) -> DataFrame:
    """The five chunks closest to one query text, as an index smoke test."""
    return similarity_search(chunk_table(spark, tables_dir), query_text, k=5,
                             columns=["page_content"])


RETRIEVE_TOPK_LOGGED_QUESTIONS_SQL = f"""
WITH q AS (SELECT DISTINCT lower({collapse('question')}) AS question FROM request_log),
qs AS (SELECT question FROM q WHERE question <> ''),
c AS ({CURRENT_CHUNKS_SQL}),
h AS {topk('qs', 'question', 'question', 'c', ['unique_chunk_index'], 'page_content', 5)}
SELECT h.question, h.rank, h.unique_chunk_index, c.source, h.score FROM h JOIN c USING (unique_chunk_index)
"""


def logged_questions(log: DataFrame) -> DataFrame:
    """Distinct question forms of the request log (trimmed, lower-cased,
    white space collapsed); empty forms skipped."""
    return (log.select(SV.retrieval_query_form(F.col("question")).alias("question"))
            .filter(F.col("question") != "").distinct())


def retrieve_topk_logged_questions(spark: SparkSession, tables_dir: str,
                                   k: int = 5) -> DataFrame:
    """Top-k current chunks for every distinct logged question."""
    qs = logged_questions(read_table(spark, tables_dir, "request_log"))
    chunks = current_chunks(spark, tables_dir)
    return (text_topk(qs, chunks, k, qid="question", q_text="question",
                      doc_keys=["unique_chunk_index"], d_text="page_content",
                      doc_cols=["source"])
            .select("question", "rank", "unique_chunk_index", "source", "score"))


COLLECT_CONTEXT_SQL = f"""
WITH c AS ({CURRENT_CHUNKS_SQL}),
h AS {topk('eval_cases', 'request_id', 'request', 'c', ['unique_chunk_index'], 'page_content', 5)}
SELECT e.request_id,
       coalesce(list({{'rank': h.rank, 'unique_chunk_index': h.unique_chunk_index, 'source': c.source,
                      'page_content': c.page_content, 'score': h.score}} ORDER BY h.rank)
                FILTER (WHERE h.rank IS NOT NULL), []) AS context
FROM eval_cases e LEFT JOIN h USING (request_id) LEFT JOIN c USING (unique_chunk_index)
GROUP BY e.request_id
"""

CONTEXT_FIELDS = ["rank", "unique_chunk_index", "source", "page_content", "score"]


def context_hits(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top-k current chunks per evaluation case, long form."""
    cases = read_table(spark, tables_dir, "eval_cases")
    return text_topk(cases, current_chunks(spark, tables_dir), k, qid="request_id",
                     q_text="request", doc_keys=["unique_chunk_index"],
                     d_text="page_content", doc_cols=["source", "page_content"])


def collect_context(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each evaluation case's top-k chunks nested in rank order."""
    cases = read_table(spark, tables_dir, "eval_cases")
    return nest_context(cases, context_hits(spark, tables_dir, k), "request_id",
                        CONTEXT_FIELDS)


EVAL_RETRIEVAL_METRICS_SQL = f"""
WITH ctx AS ({COLLECT_CONTEXT_SQL}),
exp AS (SELECT request_id, list_distinct(list_filter(list_transform(expected_retrieved_context,
               lambda x: {trim('x.doc_uri')}), lambda u: u IS NOT NULL)) AS expected FROM eval_cases),
j AS (SELECT e.request_id, e.expected, list_transform(c.context, lambda x: x.source) AS srcs
      FROM exp e JOIN ctx c USING (request_id) WHERE len(e.expected) > 0)
SELECT request_id, CAST(len(expected) AS BIGINT) AS n_expected,
       len(list_intersect(expected, list_distinct(srcs))) / len(expected) AS recall_at_5,
       CASE WHEN len(list_distinct(srcs)) = 0 THEN 0.0
            ELSE len(list_intersect(expected, list_distinct(srcs))) / len(list_distinct(srcs)) END AS precision_at_5,
       coalesce(1.0 / list_position(list_transform(srcs, lambda s: list_contains(expected, s)), true), 0.0) AS reciprocal_rank
FROM j
"""


def expected_pages(cases: DataFrame) -> DataFrame:
    """Distinct trimmed expected doc_uri values per case, nulls dropped."""
    from ragweave.functions.text import trim_ws
    return cases.select("request_id", F.array_distinct(F.filter(F.transform(
        "expected_retrieved_context", lambda x: trim_ws(x["doc_uri"])),
        lambda u: u.isNotNull())).alias("expected"))


def page_metrics(expected: F.Column, ranked_pages: F.Column, k_label: str = "5"):
    """recall, precision and reciprocal rank of a ranked page list."""
    got = F.array_distinct(F.filter(ranked_pages, lambda u: u.isNotNull()))
    hit = F.size(F.array_intersect(expected, got))
    first = F.array_position(F.transform(ranked_pages, lambda u: F.array_contains(expected, u)),
                             F.lit(True))
    return (
        (hit / F.size(expected)).alias(f"recall_at_{k_label}"),
        F.when(F.size(got) == 0, F.lit(0.0)).otherwise(hit / F.size(got)).alias(f"precision_at_{k_label}"),
        F.when(first > 0, 1.0 / first).otherwise(F.lit(0.0)).alias("reciprocal_rank"),
    )


def eval_retrieval_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall, precision and reciprocal rank at 5 per evaluation case."""
    cases = read_table(spark, tables_dir, "eval_cases")
    ctx = collect_context(spark, tables_dir)
    j = (expected_pages(cases).filter(F.size("expected") > 0).join(ctx, "request_id")
         .withColumn("pages", F.transform("context", lambda x: x["source"])))
    return j.select("request_id", F.size("expected").cast("bigint").alias("n_expected"),
                    *page_metrics(F.col("expected"), F.col("pages")))


BENCHMARK_RETRIEVAL_METRICS_SQL = f"""
WITH hits AS ({RETRIEVE_TOPK_BENCHMARK_SQL}),
rel AS (SELECT b.item_id, d.doc_id FROM benchmark b JOIN documents d ON contains(d.text, b.text)),
nrel AS (SELECT item_id, count(DISTINCT doc_id) AS n_relevant FROM rel GROUP BY item_id),
h AS (SELECT hits.*, (rel.doc_id IS NOT NULL) AS relevant FROM hits LEFT JOIN rel USING (item_id, doc_id))
SELECT n.item_id, n.n_relevant,
       count(DISTINCT h.doc_id) FILTER (WHERE h.relevant) / n.n_relevant AS recall_at_k,
       count(DISTINCT h.doc_id) FILTER (WHERE h.relevant) / count(DISTINCT h.doc_id) AS precision_at_k,
       coalesce(1.0 / min(h.rank) FILTER (WHERE h.relevant), 0.0) AS reciprocal_rank
FROM nrel n JOIN h USING (item_id) GROUP BY n.item_id, n.n_relevant
"""


def relevant_documents(bench: DataFrame, docs: DataFrame, block_items: int = 10_000) -> DataFrame:
    """(item_id, doc_id) pairs where the document contains the passage
    verbatim.

    A substring test has no join key, so candidates come from an equi-join
    on the passage's rarest token against the documents' token postings. The
    first and last token may be cut off words, so only those between them
    count: a document that contains the passage has each of them whole. Every
    candidate pair is then checked exactly. Passages without such a token are
    short or hold no words; all documents are searched for these, ``block_items``
    passages at a time.
    """
    inner = F.regexp_replace("text", r"^[\p{L}\p{N}]+|[\p{L}\p{N}]+$", "")
    items = bench.where("text is not null").select("item_id", F.col("text").alias("passage"), tokens(inner).alias("inner"))
    texts = docs.select("doc_id", "text")
    dt = docs.select("doc_id", F.explode(tokens(F.col("text"))).alias("tok"))
    asked = items.select("item_id", F.explode("inner").alias("tok"))
    df_tok = dt.join(asked.select("tok").distinct(), "tok", "left_semi").groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    # a token that no document has rules the passage out
    rarest = (asked.join(df_tok, "tok", "left").groupBy("item_id")
              .agg(F.min(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "tok")).alias("r")).select("item_id", "r.tok"))
    found = (rarest.join(dt, "tok").select("item_id", "doc_id").distinct().join(items.drop("inner"), "item_id").join(texts, "doc_id")
             .where(F.contains("text", "passage")).select("item_id", "doc_id"))
    others = items.where(F.size("inner") == 0).select("item_id", "passage")
    blocks = -(-others.count() // block_items)
    for number in range(blocks):
        block = others.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number)
        found = found.unionByName(texts.join(F.broadcast(block), F.contains("text", "passage")).select("item_id", "doc_id"))
    return found.distinct()


def benchmark_retrieval_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark retrieval scored against documents containing the passage."""
    relevant = checkpoint(relevant_documents(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents")))
    counts = relevant.groupBy("item_id").agg(F.count("*").alias("n_relevant"))
    hits = (retrieve_topk_benchmark(spark, tables_dir).select("item_id", "rank", "doc_id")
            .join(relevant.withColumn("hit", F.lit(True)), ["item_id", "doc_id"], "left"))
    # at most k rows an item
    scored = hits.groupBy("item_id").agg(
        F.countDistinct("doc_id").alias("n_docs"), F.countDistinct(F.when(F.col("hit"), F.col("doc_id"))).alias("n_hits"),
        F.min(F.when(F.col("hit"), F.col("rank"))).alias("first"))
    return counts.join(scored, "item_id").select(
        "item_id", "n_relevant", (F.col("n_hits") / F.col("n_relevant")).alias("recall_at_k"),
        (F.col("n_hits") / F.col("n_docs")).alias("precision_at_k"), F.coalesce(1.0 / F.col("first"), F.lit(0.0)).alias("reciprocal_rank"))


UNCITED_PAGES_SQL = f"""
WITH c AS ({CURRENT_CHUNKS_SQL}),
cited AS (SELECT DISTINCT unnest(list_transform(retrieved, lambda r: r.doc_uri)) AS u FROM request_log)
SELECT source, count(*) AS n_chunks FROM c WHERE source IS NOT NULL
  AND source NOT IN (SELECT u FROM cited WHERE u IS NOT NULL) GROUP BY source
"""


def uncited_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pages that no logged answer retrieved."""
    return SV.uncited_pages(read_table(spark, tables_dir, "request_log"),
                            current_chunks(spark, tables_dir))


STALE_CITATIONS_SQL = f"""
WITH c AS ({CURRENT_CHUNKS_SQL}),
l AS (SELECT DISTINCT ON (request_id) * FROM request_log),
x AS (SELECT DISTINCT request_id, ts, unnest(list_transform(retrieved, lambda r: r.doc_uri)) AS doc_uri FROM l)
SELECT doc_uri, count(DISTINCT request_id) AS n_requests, max(ts) AS last_cited FROM x
WHERE doc_uri IS NOT NULL AND doc_uri NOT IN (SELECT source FROM c WHERE source IS NOT NULL)
GROUP BY doc_uri
"""


def stale_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited pages no longer in the current chunk table."""
    return SV.stale_citations(read_table(spark, tables_dir, "request_log"),
                              current_chunks(spark, tables_dir))


RETRIEVAL_DRIFT_SQL = f"""
WITH cur AS ({RETRIEVE_TOPK_LOGGED_QUESTIONS_SQL}),
cp AS (SELECT question, list_distinct(list(source)) AS pages FROM cur GROUP BY question),
r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
q AS (SELECT request_id, program_id, lower({collapse('question')}) AS question,
             list_distinct(list_filter(list_transform(retrieved, lambda x: x.doc_uri), lambda u: u IS NOT NULL)) AS logged
      FROM r WHERE status_code = 200 AND len(retrieved) > 0),
o AS (SELECT q.program_id, coalesce(len(list_intersect(q.logged, coalesce(cp.pages, []))) / len(q.logged), 0.0) AS overlap
      FROM q LEFT JOIN cp USING (question))
SELECT program_id, count(*) AS n_requests, avg(overlap) AS mean_overlap,
       count(*) FILTER (WHERE overlap = 0) AS n_zero_overlap
FROM o GROUP BY program_id
"""


def retrieval_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of logged and current retrieval per program."""
    log = read_table(spark, tables_dir, "request_log")
    return SV.retrieval_drift(log, retrieve_topk_logged_questions(spark, tables_dir))


ANSWER_GROUNDING_SQL = f"""
WITH c AS ({CURRENT_CHUNKS_SQL}),
l AS (SELECT DISTINCT ON (request_id) * FROM request_log),
a AS (SELECT request_id, program_id, {token_set('response')} AS t FROM l
      WHERE status_code = 200 AND response IS NOT NULL),
p AS (SELECT DISTINCT request_id, unnest(list_transform(retrieved, lambda r: r.doc_uri)) AS doc_uri FROM l),
pt AS (SELECT DISTINCT source AS doc_uri, unnest({token_set('page_content')}) AS token FROM c
       WHERE source IS NOT NULL),
rt AS (SELECT request_id, unnest(t) AS token FROM a),
g AS (SELECT rt.request_id, count(DISTINCT rt.token) AS n FROM rt
      JOIN p ON p.request_id = rt.request_id
      JOIN pt ON pt.doc_uri = p.doc_uri AND pt.token = rt.token
      GROUP BY rt.request_id)
SELECT a.request_id, a.program_id, len(a.t) AS n_tokens, coalesce(g.n, 0) AS n_grounded,
       CASE WHEN len(a.t) = 0 THEN NULL ELSE coalesce(g.n, 0) / len(a.t) END AS grounded_share
FROM a LEFT JOIN g USING (request_id)
"""


def answer_grounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each logged answer is supported by the pages it cited:
    distinct response tokens found in those pages' current chunks."""
    return SV.answer_grounding(read_table(spark, tables_dir, "request_log"),
                               current_chunks(spark, tables_dir))
