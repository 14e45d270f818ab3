"""Labelled documents for training classifiers, and their held-out part."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_col: str, folds: int) -> Column:
    """crc32 of an id written as text, modulo ``folds``: a stable fold number."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text", max_chars: int = 200_000) -> pd.DataFrame:
    """At most ``per_class`` documents of each label, as (text, label).

    They are chosen by a hash of their ids, from texts of at most
    ``max_chars``, so the size is bounded and the choice is stable. Ids with
    contradicting or null labels, and null texts, are left out.
    """
    clear = (labels.groupBy(F.col(id_col).alias("id"))
             .agg(F.min(label_col).alias("label"), F.max(label_col).alias("other"))
             .where("label = other").select("id", "label"))
    chosen = None
    for value in (0, 1):
        some = clear.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= max_chars)
    return (texts.join(F.broadcast(chosen), "id").orderBy("id").dropDuplicates(["id"])
            .select("text", F.col("label").cast("int").alias("label")).toPandas())
