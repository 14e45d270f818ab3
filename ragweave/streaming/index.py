"""Index sync as a stream over the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.functions.text import content_hash, is_blank
from ragweave.models import Embedder
from ragweave.operators.changes import change_winners
from ragweave.operators.corpus import KEY
from ragweave.operators.index import INDEX_COLUMNS
from ragweave.streaming.common import read_batches, run_available, write_batch

WIN = ("struct<version:bigint,is_delete:boolean,arrived_at:timestamp,page_content:string,"
       "source:string,shard:string,chunk_index:bigint>")
DELTA_SCHEMA = (
    f"unique_chunk_index string, win {WIN}, content_hash string, embedder_id string, "
    "embedding array<float>")


def sync_stream(stream: DataFrame, base_index: DataFrame, embedder: Embedder, out: str) -> DataFrame:
    """Apply the change feed to a stored index, micro-batch by micro-batch.

    Each batch writes, per changed key, its winning change (the same
    highest-version rule as the batch merge) with the vector of its text:
    reused from the stored index when the text hash is unchanged, embedded
    otherwise. The current index is the base index merged with all batch
    deltas by the greatest (version, delete, arrival, text) per key, so a
    late row of an older version never overwrites newer state, and a
    replayed batch (same folder) changes nothing.
    """
    spark = stream.sparkSession
    stored = base_index.select(KEY, F.col("content_hash").alias("_h"),
                               F.col("embedding").alias("_e"), F.col("embedder_id").alias("_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        w = change_winners(batch)
        h = content_hash(F.col("win.page_content"))
        j = w.withColumn("content_hash", F.when(~F.col("win.is_delete"), h)).join(stored, KEY, "left")
        reuse = (F.col("_h") == F.col("content_hash")) & (F.col("_id") == embedder.embedder_id)
        kept = j.filter(reuse).select(KEY, "win", "content_hash", "_e")
        fresh = j.filter(~F.coalesce(reuse, F.lit(False)))
        fresh = fresh.withColumn("_e", F.when(~F.col("win.is_delete") & ~is_blank(F.col("win.page_content")),
                                              embedder.embed(F.col("win.page_content"))))
        delta = (kept.unionByName(fresh.select(KEY, "win", "content_hash", "_e"))
                 .select(KEY, "win", "content_hash", F.lit(embedder.embedder_id).alias("embedder_id"),
                         F.col("_e").alias("embedding")))
        write_batch(delta, f"{out}/deltas", batch_id)

    run_available(stream, f"{out}/_checkpoint", handle)
    deltas = read_batches(spark, f"{out}/deltas", DELTA_SCHEMA).drop("batch")
    base = base_index.select(
        KEY, F.struct(F.col("last_version").cast("bigint").alias("version"),
                      F.lit(False).alias("is_delete"),
                      F.lit(None).cast("timestamp").alias("arrived_at"),
                      "page_content", "source", F.lit(None).cast("string").alias("shard"),
                      F.lit(None).cast("bigint").alias("chunk_index")).alias("win"),
        "content_hash", "embedder_id", "embedding")
    merged = (base.unionByName(deltas).groupBy(KEY)
              .agg(F.max_by(F.struct("win", "content_hash", "embedder_id", "embedding"),
                            F.col("win")).alias("r")))
    return (merged.filter(~F.col("r.win.is_delete") & ~is_blank(F.col("r.win.page_content")))
            .select(KEY, F.col("r.win.source").alias("source"),
                    F.col("r.win.page_content").alias("page_content"),
                    F.col("r.content_hash").alias("content_hash"),
                    F.col("r.embedder_id").alias("embedder_id"),
                    F.col("r.embedding").alias("embedding"))
            .select(*INDEX_COLUMNS))
