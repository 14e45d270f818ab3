"""SQL text fragments for the reference SQL kept beside the jobs.

The reference SQL is written for DuckDB over the same Parquet tables; these
helpers spell the shared text rules (white space, tokens, normal forms)
once, matching the Spark column functions in :mod:`ragweave.functions.text`.
"""

# White space as Python's str.isspace defines it.
WS = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
TOKEN = r"[\p{L}\p{N}]+"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(x: str) -> str:
    return f"regexp_replace({trim(x)}, '{WS}+', ' ', 'g')"


def qnorm(x: str) -> str:
    return f"regexp_replace(lower({collapse(x)}), '[? ]+$', '')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR length({trim(x)}) = 0)"


def tokens(x: str) -> str:
    return f"coalesce(regexp_extract_all(lower({x}), '{TOKEN}'), [])"


def token_set(x: str) -> str:
    return f"list_sort(list_distinct({tokens(x)}))"


def topk(queries: str, qid: str, qtext: str, docs: str, dkeys: list[str],
         dtext: str, k: int) -> str:
    """Exact top-k by token-set cosine with zero-score fill, as a query
    over the relations ``queries`` (qid, qtext) and ``docs`` (keys, text).
    Returns qid, rank, keys..., score."""
    keys = ", ".join(dkeys)
    dk = ", ".join(f"d.{c}" for c in dkeys)
    return f"""(
  WITH tq AS (SELECT {qid} AS qid, {token_set(qtext)} AS t FROM {queries}),
  td AS (SELECT {keys}, {token_set(dtext)} AS t FROM {docs}),
  qp AS (SELECT qid, len(t) AS n, unnest(t) AS tok FROM tq),
  dp AS (SELECT {keys}, len(t) AS n, unnest(t) AS tok FROM td),
  pairs AS (SELECT qp.qid, {dk}, round(count(*) / sqrt(CAST(any_value(qp.n) AS DOUBLE) * any_value(d.n)), 6) AS score
            FROM qp JOIN dp d USING (tok) GROUP BY qp.qid, {dk}),
  fill AS (SELECT {keys} FROM td ORDER BY {keys} LIMIT {k}),
  cand AS (SELECT qid, {keys}, max(score) AS score FROM (
             SELECT * FROM pairs UNION ALL SELECT tq.qid, {keys}, 0.0 FROM tq, fill)
           GROUP BY qid, {keys})
  SELECT qid AS {qid}, CAST(row_number() OVER (PARTITION BY qid ORDER BY score DESC, {keys}) AS INTEGER) AS rank,
         {keys}, score
  FROM cand QUALIFY rank <= {k})"""
