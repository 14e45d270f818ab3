"""Chunk tables: ingest shard files, key and validate chunks, profile pages,
and cut whole documents into overlapping chunks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType)

from ragweave.functions.text import is_blank, normal_text

# Schema of one line of a chunk shard file.
CHUNK_LINE_SCHEMA = StructType([
    StructField("chunk_index", LongType()),
    StructField("source", StringType()),
    StructField("page_content", StringType()),
    StructField("metadata", StructType([
        StructField("title", StringType()),
        StructField("section", StringType()),
        StructField("updated_at", StringType()),
        StructField("lang", StringType()),
    ])),
])

KEY = "unique_chunk_index"


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Drop columns; names that are absent are ignored."""
    return df.drop(*cols)


def align_columns(df: DataFrame) -> DataFrame:
    """Put columns in name order so differently ordered files line up."""
    return df.select(sorted(df.columns))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; fails when a column is missing on a side."""
    return reduce(DataFrame.unionByName, dfs)


def chunk_key(scope_cols=("shard",), id_col: str = "chunk_index"):
    """Composite key column: scope values and the chunk id joined by ':'."""
    return F.concat_ws(":", *[F.col(c) for c in scope_cols],
                       F.col(id_col).cast("string"))


def key_chunks(df: DataFrame, scope_cols=()) -> DataFrame:
    """Name the index key. Without scope columns the chunk id is renamed as
    is; with them the key is ``scope:...:chunk_index`` and stays unique
    across shards."""
    if not scope_cols:
        return df.withColumnRenamed("chunk_index", KEY)
    return df.withColumn(KEY, chunk_key(scope_cols))


def ingest_shards(shards: list[DataFrame]) -> DataFrame:
    """Combine shard files into one chunk table: drop metadata, align
    columns, union by name and rename the chunk id to the index key."""
    aligned = [align_columns(drop_columns(s, "metadata")) for s in shards]
    return align_columns(key_chunks(union_by_name(*aligned)))


def build_chunk_table(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Key and validate raw chunk lines.

    Returns ``(table, quarantine)``. Exact repeated lines count once. Lines
    with null or blank text are rejected as ``blank_text``; then every line
    of a key holding more than one distinct (source, page_content) pair is
    rejected as ``key_conflict``. The table has one row per remaining key.

    A key's pairs are all equal when its smallest is its greatest, so one
    aggregation gives the table, and every text is shuffled once.
    """
    def keyed_lines(df: DataFrame) -> DataFrame:
        return df.withColumn(KEY, chunk_key()).withColumn("_blank", is_blank(F.col("page_content")))

    # The table doesn't need the metadata, so its scan skips them; the
    # quarantine keeps whole lines.
    pair = F.struct("source", "page_content")
    per_key = (keyed_lines(records.select("shard", "chunk_index", "source", "page_content")).filter(~F.col("_blank"))
               .groupBy(KEY).agg(F.min(F.struct("shard", "chunk_index")).alias("_at"), F.min(pair).alias("_low"), F.max(pair).alias("_high")))
    table = per_key.filter("_low <=> _high").select(KEY, "_at.*", "_low.*")
    lines = keyed_lines(records.dropDuplicates())
    line_cols = [c for c in records.columns]
    quarantine = (
        lines.filter(F.col("_blank")).select(*line_cols, KEY,
                                             F.lit("blank_text").alias("reason"))
        .unionByName(lines.filter(~F.col("_blank"))
                     .join(per_key.filter("not (_low <=> _high)").select(KEY), KEY)
                     .select(*line_cols, KEY,
                             F.lit("key_conflict").alias("reason")))
    )
    return table, quarantine


def chunk_key_collisions(records: DataFrame) -> DataFrame:
    """chunk_index values that occur on more than one line, with how many
    lines, shards and distinct texts (null counting as one) they span."""
    return (records.groupBy("chunk_index").agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.countDistinct("shard").alias("n_shards"),
                (F.countDistinct("page_content")
                 + F.max(F.col("page_content").isNull().cast("int"))
                 ).cast("bigint").alias("n_texts"))
            .filter(F.col("n_lines") > 1)
            .withColumn("cross_shard", F.col("n_shards") > 1))


def page_chunk_profile(records: DataFrame) -> DataFrame:
    """Per (shard, source): lines, blank lines, repeated lines and text
    size in code points, before any validation."""
    line = F.struct(*[F.col(c) for c in records.columns
                      if c not in ("shard", "source")])
    n_chars = F.length("page_content")
    return records.groupBy("shard", "source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_blank(F.col("page_content"))).alias("n_blank"),
        (F.count(F.lit(1)) - F.countDistinct(line)).alias("n_repeated"),
        F.coalesce(F.sum(n_chars), F.lit(0)).cast("bigint").alias("total_chars"),
        F.coalesce(F.max(n_chars), F.lit(0)).cast("bigint").alias("max_chars"),
    )


def page_path(source) -> F.Column:
    """Source URL without its first four '/'-separated parts."""
    return F.array_join(F.slice(F.split(source, "/"), 5, 1 << 30), "/")


def cross_shard_pages(chunks: DataFrame) -> DataFrame:
    """Pages published in more than one shard, and whether each shard's
    chunk texts, in chunk order, form exactly the same list.

    Lists are compared position by position: a page is identical when every
    position is present in all of its shards with one distinct text there.
    """
    rows = (chunks.filter(F.col("source").isNotNull())
            .select(page_path(F.col("source")).alias("page_path"), "shard",
                    "chunk_index", "page_content"))
    pos = rows.withColumn("pos", F.row_number().over(
        Window.partitionBy("page_path", "shard").orderBy("chunk_index")))
    per_pos = pos.groupBy("page_path", "pos").agg(
        F.countDistinct("shard").alias("n_at_pos"),
        (F.countDistinct("page_content")
         + F.max(F.col("page_content").isNull().cast("int"))).alias("n_texts"))
    pages = rows.groupBy("page_path").agg(
        F.array_sort(F.collect_set("shard")).alias("shards"),
        F.count(F.lit(1)).alias("n_chunks"))
    same = per_pos.join(pages.select("page_path", F.size("shards").alias("ns")),
                        "page_path").groupBy("page_path").agg(
        F.bool_and((F.col("n_at_pos") == F.col("ns"))
                   & (F.col("n_texts") == 1)).alias("identical"))
    return (pages.filter(F.size("shards") > 1)
            .join(same, "page_path", "left")
            .select("page_path", "shards", "n_chunks", "identical"))


def duplicate_chunk_texts(chunks: DataFrame) -> DataFrame:
    """Groups of keys whose texts are equal after trimming and collapsing
    white space (case and Unicode form kept)."""
    return (chunks.withColumn("_norm", normal_text(F.col("page_content")))
            .groupBy("_norm").agg(
                F.min(KEY).alias("group_key"),
                F.count(F.lit(1)).alias("n_keys"),
                F.countDistinct("source").alias("n_sources"),
                F.array_sort(F.collect_list(KEY)).alias("keys"))
            .filter(F.col("n_keys") > 1)
            .drop("_norm"))


def chunk_documents(docs: DataFrame, size: int = 1000, overlap: int = 200,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each text into chunks of ``size`` code points that overlap by
    ``overlap``. Chunk p starts at ``p * (size - overlap)``; the last chunk
    reaches the end of the text. Null or empty text gives no chunk.

    Each document expands in its own task (``explode(sequence(...))``), so
    the work is spread by document and needs no shuffle.
    """
    step = size - overlap
    if step <= 0:
        raise ValueError("overlap must be smaller than size")
    n = F.length(F.col(text_col))
    last = F.greatest(F.lit(0), F.ceil((n - F.lit(size)) / F.lit(step)))
    return (docs.filter(F.col(text_col).isNotNull() & (n > 0))
            .select(id_col, text_col,
                    F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("chunk_no"))
            .select(
                F.col(id_col),
                F.col("chunk_no").cast("int").alias("chunk_no"),
                F.concat_ws(":", F.col(id_col).cast("string"),
                            F.col("chunk_no").cast("string")).alias(KEY),
                (F.col("chunk_no") * step).cast("int").alias("start_char"),
                F.substring(F.col(text_col), F.col("chunk_no") * step + 1,
                            size).alias("chunk_text")))
