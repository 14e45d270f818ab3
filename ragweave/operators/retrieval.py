"""Similarity joins and top-k retrieval.

Set cosine, ``|A ∩ B| / sqrt(|A| |B|)`` over sets of tokens or hashed
features, ranks every document for every query, zero scores included, so
an exact top-k may have to look at every (query, document) pair. Materialising
those pairs as join rows (one row per shared feature) costs far more than
scoring them: on a corpus with a small working vocabulary nearly every
pair shares a few common words.

The join is therefore blocked. Documents are numbered in the order of their
keys and packed into blocks of an inverted index (:mod:`.set_index`), which
take a small part of the room of the sets themselves. Queries are hashed into blocks of at
most ``block_queries`` rows; each pair of a query block and a group of index
blocks is one cogroup task. Only the numbers and scores of the k best
documents per query leave it; their columns are joined to the final hits.

Texts are compared by their 64-bit hashes. Among ten million different words, the chance that
any two share one is about 3 in a million.

Scores are rounded half-up to 6 decimals the way Spark's ``round`` does,
and ties go to the smaller document key.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, LongType, StructField, StructType

from ragweave.functions.text import token_set
from ragweave.operators.set_index import INDEX_SCHEMA, index_documents, search_group
from ragweave.session import stored

# Rows per block; a place in an index block takes two bytes.
BLOCK_DOCS = 65_536
BLOCK_QUERIES = 131_072
# Index blocks that one task may hold.
GROUP_BLOCKS = 32
# Smaller jobs are cut into about so many tasks, but not below these rows each.
TASKS = 64
# So many hits of queries take the room of one document in the index.
HITS_PER_DOC = 4
LEAST_QUERIES = 1024
LEAST_DOCS = 16_384


def set_cosine(common: Column, n_a: Column, n_b: Column) -> Column:
    """Rounded set cosine; 0 when either set is empty."""
    return F.when((n_a > 0) & (n_b > 0),
                  F.round(common.cast("double")
                          / F.sqrt(n_a.cast("double") * n_b.cast("double")), 6)
                  ).otherwise(F.lit(0.0))


def _with_feature_ids(df: DataFrame, features: str | Column, columns: Sequence[str]) -> DataFrame:
    """``columns`` and the features ``_f`` as 64-bit numbers; texts by their hash."""
    df = df.withColumn("_f", F.col(features) if isinstance(features, str) else features)
    is_number = isinstance(df.schema["_f"].dataType.elementType, IntegralType)
    ids = F.col("_f").cast("array<bigint>") if is_number else F.transform("_f", lambda t: F.xxhash64(t))
    return df.select(*columns, ids.alias("_f"))


def _parts(n: int, size: int) -> int:
    return max(1, -(-n // size))


def _score_pairs(queries: DataFrame, index: DataFrame, k: int, qid: str) -> DataFrame:
    """The k best documents per query and group of index rows. ``queries`` has a row
    per group to search (``_qb, _dg``), ``index`` a row per block of queries."""
    schema = StructType([queries.schema[qid], StructField("_units", ArrayType(LongType())), StructField("_nos", ArrayType(LongType()))])
    return queries.groupBy("_qb", "_dg").cogroup(index.groupBy("_qb", "_dg")).applyInArrow(search_group(k, qid), schema)


def set_topk(queries: DataFrame, docs: DataFrame, k: int,
             qid: str = "qid", q_feats: str = "features",
             doc_keys: Sequence[str] = ("key",), d_feats: str | Column = "features",
             block_queries: int = BLOCK_QUERIES,
             block_docs: int = BLOCK_DOCS, carry: Sequence[str] = ()) -> DataFrame:
    """Exact top-k documents per query by set cosine.

    ``queries``: a unique ``qid`` and a distinct feature array; ``docs``:
    unique key columns and a distinct feature array (null arrays are
    empty). Returns ``qid, rank, *doc_keys, score, *carry`` with
    ``min(k, #docs)`` rows per query, ordered by score descending, then the
    document keys ascending; ``carry`` are document columns passed through
    to the hits. ``d_feats`` may be an expression, which then runs once per document.
    Blocks of documents that cannot reach a query's k-th score are skipped.
    """
    doc_keys = list(doc_keys)
    carry = [c for c in carry if c not in doc_keys]
    block_docs = min(block_docs, BLOCK_DOCS)
    # counting, finding ranges and sorting each read all documents
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "set_topk")
    # numbers follow the order of the keys: the high bits of a number are its partition
    n_docs, n_queries = docs.count(), queries.count()
    n_parts = max(_parts(n_docs, max(1, block_docs // 2)), min(TASKS, n_docs // LEAST_DOCS))
    # the texts that are only passed through stay where they are
    ordered = docs.repartitionByRange(n_parts, *doc_keys).sortWithinPartitions(*doc_keys)
    numbered = _with_feature_ids(ordered, d_feats, ["_row"]).withColumn("_no", F.monotonically_increasing_id())
    index = stored(numbered.mapInArrow(index_documents(block_docs), INDEX_SCHEMA), "set_topk")
    # every block of queries gets a copy of the index, and every group of documents gives k hits per query
    even = round(sqrt(TASKS * HITS_PER_DOC * n_docs / max(1, k * n_queries)))
    n_dg = max(_parts(n_parts, GROUP_BLOCKS), min(n_parts, max(even, TASKS // _parts(n_queries, LEAST_QUERIES)), TASKS, n_docs // LEAST_DOCS))
    n_qb = max(_parts(n_queries, block_queries), min(_parts(n_queries, LEAST_QUERIES), TASKS // n_dg))
    q = (_with_feature_ids(queries, q_feats, [qid]).withColumn("_qb", F.pmod(F.xxhash64(qid), F.lit(n_qb)).cast("int"))
         .withColumn("_dg", F.explode(F.sequence(F.lit(0), F.lit(n_dg - 1)))))
    group = F.floor(F.shiftright("_first", 33) * n_dg / n_parts).cast("int")
    sent = index.drop("_rows").withColumn("_dg", group).withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(n_qb - 1))))
    found = _score_pairs(q, sent, k, qid)
    hits = F.transform(F.arrays_zip("_units", "_nos"), lambda h: F.struct((-h["_units"]).alias("u"), h["_nos"].alias("no")))
    best = stored(found.groupBy(qid).agg(F.slice(F.array_sort(F.flatten(F.collect_list(hits))), 1, k).alias("_hits")), "set_topk")
    return (best.select(qid, F.posexplode("_hits").alias("_at", "_hit"))
            .select(qid, (F.col("_at") + 1).alias("rank"), F.col("_hit.no").alias("_no"), (-F.col("_hit.u") / F.lit(1e6)).alias("score"))
            .join(_found_documents(best, index, docs.select("_row", *doc_keys, *carry)), "_no").select(qid, "rank", *doc_keys, "score", *carry))


def _found_documents(best: DataFrame, index: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents that some query found, with their numbers ``_no``.

    The others are left out before the join, by a table with one bit per document.
    """
    rows = index.select("_first", F.posexplode("_rows").alias("_at", "_row")).select((F.col("_first") + F.col("_at")).alias("_no"), "_row")
    found = rows.join(best.select(F.explode("_hits.no").alias("_no")).distinct(), "_no")
    bit = F.expr("shiftleft(1L, cast(_row & 63 as int))")
    bits = found.groupBy(F.shiftright("_row", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (docs.join(F.broadcast(bits), F.shiftright("_row", 6) == F.col("_word")).where(F.col("_bits").bitwiseAND(bit) != 0)
            .drop("_word", "_bits").join(found, "_row").drop("_row"))


def text_topk(queries: DataFrame, docs: DataFrame, k: int, qid: str,
              q_text: str, doc_keys: Sequence[str], d_text: str,
              doc_cols: Sequence[str] = ()) -> DataFrame:
    """Exact top-k by the cosine of distinct lower-cased token sets.

    Stands in for an embedding model in retrieval jobs: a pure function of
    the two texts. ``doc_cols`` are document columns carried to the hits.
    """
    qs = queries.select(qid, token_set(F.col(q_text)).alias("features"))
    carry = [c for c in doc_cols if c not in doc_keys]
    ds = docs.select(*dict.fromkeys([*doc_keys, *carry, d_text]))
    return set_topk(qs, ds, k, qid=qid, doc_keys=doc_keys, d_feats=token_set(F.col(d_text)), carry=carry)


def similarity_search(chunks: DataFrame, query_text: str, k: int = 5,
                      columns: Sequence[str] = ("page_content",),
                      key: str = "unique_chunk_index") -> DataFrame:
    """The k chunks closest to one query text, with chosen columns.

    One query needs no join: each chunk is scored in place and Spark keeps
    a bounded top-k per partition (``TakeOrderedAndProject``).
    """
    q = token_set(F.lit(query_text))
    d = token_set(F.col("page_content"))
    common = F.size(F.array_intersect(q, d))
    scored = chunks.select(key, *[c for c in columns if c != key],
                           set_cosine(common, F.size(q), F.size(d)).alias("score"))
    top = scored.orderBy(F.col("score").desc(), F.col(key).asc()).limit(k)
    return (top.withColumn("rank", F.row_number().over(
                Window.orderBy(F.col("score").desc(), F.col(key).asc())))
            .select("rank", key, *[c for c in columns if c != key], "score"))


def collect_context(queries: DataFrame, hits: DataFrame, qid: str,
                    fields: Sequence[str]) -> DataFrame:
    """Nest each query's hits, in rank order, into one ``context`` array.

    Every query gets exactly one row; one with no hits gets an empty array.
    The collected list per query is bounded by k.
    """
    nested = hits.groupBy(qid).agg(F.array_sort(F.collect_list(
        F.struct(*[F.col(c) for c in fields]))).alias("context"))
    empty = F.array().cast(nested.schema["context"].dataType)
    return (queries.select(qid).join(nested, qid, "left")
            .select(qid, F.coalesce(F.col("context"), empty).alias("context")))
