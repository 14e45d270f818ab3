"""Chunk-table jobs: ingest, key and validate, apply the change feed,
profile pages and shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragweave.operators import changes as C
from ragweave.operators import corpus as K
from ragweave.plans.sqltext import blank, collapse
from ragweave.session import read_table, run_dir
from ragweave.sources.files import scan_jsonl
from ragweave.sources.tables import write_table


def ingest_chunk_files(spark: SparkSession, shard_paths: Mapping[str, str] | list[str],
                       table: str = "ragweave_docs.chunks",
                       location: str | None = None) -> DataFrame:
    """Load chunk shard files into one chunk table, as the original
    notebook does: drop metadata, align columns, union by name, rename
    chunk_index to unique_chunk_index, overwrite the table (creating its
    schema) and mark it for change tracking.

    Each file is read with the declared line schema, so field order inside
    the files and a missing metadata field do not matter.
    """
    paths = list(shard_paths.values()) if isinstance(shard_paths, Mapping) else list(shard_paths)
    shards = [scan_jsonl(spark, p, K.CHUNK_LINE_SCHEMA) for p in paths]
    df = K.ingest_shards(shards)
    location = location or run_dir(spark, "chunk_table")
    schema = table.rsplit(".", 1)[0] if "." in table else None
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}/_schema'")
    write_table(df, table, path=f"{location}/table", track_changes=True)
    return spark.table(table)


# Keyed chunk table: repeated lines once, blank texts and conflicting keys out.
CHUNK_TABLE_SQL = f"""
WITH l AS (SELECT DISTINCT shard, chunk_index, source, page_content, metadata FROM chunk_records),
v AS (SELECT *, shard || ':' || CAST(chunk_index AS VARCHAR) AS unique_chunk_index
      FROM l WHERE NOT {blank('page_content')}),
p AS (SELECT unique_chunk_index FROM (SELECT DISTINCT unique_chunk_index, source, page_content FROM v)
      GROUP BY unique_chunk_index HAVING count(*) = 1)
SELECT DISTINCT unique_chunk_index, shard, chunk_index, source, page_content
FROM v WHERE unique_chunk_index IN (SELECT unique_chunk_index FROM p)
"""
BUILD_CHUNK_TABLE_SQL = CHUNK_TABLE_SQL


def chunk_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed, validated chunk table (version 0), not stored."""
    return K.build_chunk_table(read_table(spark, tables_dir, "chunk_records"))[0]


def build_chunk_table(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Build the keyed chunk table, writing rejected lines with their reason
    to a quarantine table and the table itself; returns the stored table."""
    out = out_dir or run_dir(spark, "build_chunk_table")
    table, quarantine = K.build_chunk_table(read_table(spark, tables_dir, "chunk_records"))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    table.write.mode("overwrite").parquet(f"{out}/chunks")
    return spark.read.parquet(f"{out}/chunks")


CHUNK_KEY_COLLISIONS_SQL = """
SELECT chunk_index, count(*) AS n_lines, count(DISTINCT shard) AS n_shards,
       count(DISTINCT page_content) + max(CASE WHEN page_content IS NULL THEN 1 ELSE 0 END) AS n_texts,
       count(DISTINCT shard) > 1 AS cross_shard
FROM chunk_records GROUP BY chunk_index HAVING count(*) > 1
"""


def chunk_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """chunk_index values that fail as a primary key on their own."""
    return K.chunk_key_collisions(read_table(spark, tables_dir, "chunk_records"))


PAGE_CHUNK_PROFILE_SQL = f"""
SELECT shard, source, count(*) AS n_lines,
       count(*) FILTER (WHERE {blank('page_content')}) AS n_blank,
       count(*) - count(DISTINCT (chunk_index, page_content, metadata)) AS n_repeated,
       coalesce(sum(length(page_content)), 0) AS total_chars,
       coalesce(max(length(page_content)), 0) AS max_chars
FROM chunk_records GROUP BY shard, source
"""


def page_chunk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw line profile per shard and page."""
    return K.page_chunk_profile(read_table(spark, tables_dir, "chunk_records"))


# Current chunk table: version 0 merged with the change feed.
CURRENT_CHUNKS_SQL = f"""
WITH base AS ({CHUNK_TABLE_SQL}),
c AS (SELECT DISTINCT commit_version, commit_ts, arrived_at, change_type, shard, chunk_index, source, page_content
      FROM chunk_changes),
ck AS (SELECT *, shard || ':' || CAST(chunk_index AS VARCHAR) AS unique_chunk_index
       FROM c WHERE change_type <> 'update_preimage'),
top AS (SELECT * FROM ck QUALIFY commit_version = max(commit_version) OVER (PARTITION BY unique_chunk_index)),
win AS (SELECT unique_chunk_index, commit_version, shard, chunk_index, source, page_content,
               bool_or(change_type = 'delete') OVER (PARTITION BY unique_chunk_index) AS del
        FROM top QUALIFY row_number() OVER (PARTITION BY unique_chunk_index
             ORDER BY (change_type = 'delete') DESC, arrived_at DESC, page_content DESC NULLS LAST,
                      source DESC NULLS LAST) = 1),
merged AS (
  SELECT b.unique_chunk_index, b.shard, b.chunk_index, b.source, b.page_content, 0 AS last_version
  FROM base b WHERE b.unique_chunk_index NOT IN (SELECT unique_chunk_index FROM win)
  UNION ALL
  SELECT unique_chunk_index, shard, chunk_index, source, page_content, commit_version
  FROM win WHERE NOT del)
SELECT unique_chunk_index, shard, chunk_index, source, page_content, CAST(last_version AS BIGINT) AS last_version
FROM merged WHERE NOT {blank('page_content')}
"""
APPLY_CHUNK_CHANGES_SQL = CURRENT_CHUNKS_SQL


def current_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current chunk table: version 0 with the change feed applied."""
    return C.apply_chunk_changes(chunk_table(spark, tables_dir),
                                 read_table(spark, tables_dir, "chunk_changes"))


def apply_chunk_changes(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the chunk table and store the result as
    a new table version; a rerun writes the same table again."""
    out = out_dir or run_dir(spark, "apply_chunk_changes")
    current_chunks(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/chunks")
    return spark.read.parquet(f"{out}/chunks")


CHUNK_TABLE_CHANGES_SQL = f"""
WITH o AS ({CHUNK_TABLE_SQL}), n AS ({CURRENT_CHUNKS_SQL})
SELECT coalesce(o.unique_chunk_index, n.unique_chunk_index) AS unique_chunk_index,
       CASE WHEN o.unique_chunk_index IS NULL THEN 'insert'
            WHEN n.unique_chunk_index IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.page_content AS old_text, n.page_content AS new_text
FROM o FULL OUTER JOIN n ON o.unique_chunk_index = n.unique_chunk_index
WHERE o.unique_chunk_index IS NULL OR n.unique_chunk_index IS NULL
   OR o.source IS DISTINCT FROM n.source OR o.page_content IS DISTINCT FROM n.page_content
"""


def chunk_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inserted, deleted and updated between version 0 and now."""
    return C.table_changes(chunk_table(spark, tables_dir), current_chunks(spark, tables_dir))


CROSS_SHARD_PAGES_SQL = f"""
WITH b AS ({CHUNK_TABLE_SQL}),
r AS (SELECT array_to_string(string_split(source, '/')[5:], '/') AS page_path, shard, chunk_index, page_content
      FROM b WHERE source IS NOT NULL),
l AS (SELECT page_path, shard, list(page_content ORDER BY chunk_index) AS texts, count(*) AS n FROM r GROUP BY 1, 2)
SELECT page_path, list_sort(list(shard)) AS shards, sum(n) AS n_chunks,
       count(DISTINCT texts) = 1 AS identical
FROM l GROUP BY page_path HAVING count(*) > 1
"""


def cross_shard_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages in more than one shard and whether their texts agree."""
    return K.cross_shard_pages(chunk_table(spark, tables_dir))


DUPLICATE_CHUNK_TEXTS_SQL = f"""
WITH b AS ({CHUNK_TABLE_SQL})
SELECT min(unique_chunk_index) AS group_key, count(*) AS n_keys,
       count(DISTINCT source) AS n_sources, list_sort(list(unique_chunk_index)) AS keys
FROM b GROUP BY {collapse('page_content')} HAVING count(*) > 1
"""


def duplicate_chunk_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of chunk keys holding the same normalised text."""
    return K.duplicate_chunk_texts(chunk_table(spark, tables_dir))
