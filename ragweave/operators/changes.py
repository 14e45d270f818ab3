"""Change feeds: merge row changes into a keyed table, and list the
differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.functions.text import is_blank
from ragweave.operators.corpus import KEY, chunk_key

CHANGE_COLS = ["commit_version", "commit_ts", "arrived_at", "change_type",
               "shard", "chunk_index", "source", "page_content"]


def change_winners(changes: DataFrame) -> DataFrame:
    """The deciding change per key: ``(unique_chunk_index, win)``.

    Repeated rows change no maximum and pre-images are ignored. Of the
    remaining rows only the key's highest ``commit_version`` counts; in it a
    delete wins, else the latest ``arrived_at``, then the greater text. The
    rule is a maximum over one struct, so it is a plain partial aggregation
    (map-side combine, no per-key sort) and gives the same answer in any
    arrival order or batch split.
    """
    rows = (changes.select(*CHANGE_COLS)
            .filter(F.col("change_type") != "update_preimage")
            .withColumn(KEY, chunk_key()))
    order = F.struct(
        F.col("commit_version").alias("version"),
        (F.col("change_type") == "delete").alias("is_delete"),
        F.col("arrived_at"),
        F.col("page_content"),
        F.col("source"),
        F.col("shard"),
        F.col("chunk_index"),
    )
    return rows.groupBy(KEY).agg(F.max(order).alias("win"))


def merge_winners(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply per-key winners to a keyed table.

    ``base`` may carry ``last_version``; a winner only applies when its
    version is newer, so applying the same changes twice changes nothing.
    Deletes remove the key; deletes of unknown keys do nothing; rows left
    with null or blank text are dropped.
    """
    if "last_version" not in base.columns:
        base = base.withColumn("last_version", F.lit(0).cast("bigint"))
    b = base.select(KEY, "shard", "chunk_index", "source", "page_content",
                    "last_version")
    j = b.join(winners, KEY, "full_outer")
    applies = F.col("win").isNotNull() & (
        F.col("last_version").isNull()
        | (F.col("win.version") > F.col("last_version")))
    out = j.select(
        F.col(KEY),
        F.when(applies, F.col("win.is_delete")).otherwise(
            F.col("last_version").isNull()).alias("_gone"),
        F.when(applies, F.col("win.shard")).otherwise(F.col("shard")).alias("shard"),
        F.when(applies, F.col("win.chunk_index")).otherwise(
            F.col("chunk_index")).alias("chunk_index"),
        F.when(applies, F.col("win.source")).otherwise(F.col("source")).alias("source"),
        F.when(applies, F.col("win.page_content")).otherwise(
            F.col("page_content")).alias("page_content"),
        F.when(applies, F.col("win.version")).otherwise(
            F.col("last_version")).cast("bigint").alias("last_version"),
    )
    return (out.filter(~F.col("_gone") & ~is_blank(F.col("page_content")))
            .drop("_gone"))


def apply_chunk_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into the keyed chunk table by key (upserts and
    deletes), recording the commit_version applied per key (0 if none)."""
    return merge_winners(base, change_winners(changes))


def table_changes(old: DataFrame, new: DataFrame, key: str = KEY,
                  value_cols=("source", "page_content"),
                  text_col: str = "page_content") -> DataFrame:
    """Rows inserted, deleted and updated between two versions of a table.

    Values compare null-safely; unchanged keys give no row.
    """
    o = old.select(key, F.struct(*value_cols).alias("_o"),
                   F.col(text_col).alias("old_text"))
    n = new.select(key, F.struct(*value_cols).alias("_n"),
                   F.col(text_col).alias("new_text"))
    j = o.join(n, key, "full_outer")
    kind = (F.when(F.col("_o").isNull(), "insert")
            .when(F.col("_n").isNull(), "delete")
            .when(~F.col("_o").eqNullSafe(F.col("_n")), "update"))
    return (j.select(key, kind.alias("change_type"), "old_text", "new_text")
            .filter(F.col("change_type").isNotNull()))
