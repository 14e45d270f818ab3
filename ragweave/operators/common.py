"""Small relational building blocks shared by the report operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: str = "request_id") -> DataFrame:
    """Collapse rows that are copies under one key (a shuffle on the key)."""
    return df.dropDuplicates([key])


def latest(value: Column, *order: Column) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order`` tuple.

    ``max_by`` over a struct is a partial aggregation, so a key with very
    many rows is combined map-side instead of being sorted in one task.
    """
    return F.max_by(value, F.struct(*order))


def earliest(value: Column, *order: Column) -> Column:
    """Aggregate: ``value`` of the row with the smallest ``order`` tuple."""
    return F.min_by(value, F.struct(*order))


def nearest_rank(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 percentiles: Mapping[str, str]) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    ``percentiles`` maps an output name to p as a decimal string ('0.95').
    The value returned is the one at 1-based position ``ceil(p * n)`` in
    ascending order. Values are first counted per (group, value), so each
    group is reduced to its distinct values before any ordering; a group
    with a third of all rows costs no more than its distinct values.
    """
    group_cols = list(group_cols)
    counts = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*group_cols)
    cum = (counts
           .withColumn("_cum", F.sum("_c").over(
               w.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_n", F.sum("_c").over(w)))
    aggs = []
    for name, p in percentiles.items():
        target = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(p).cast("decimal(10,6)"))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value_col))).alias(name))
    return cum.groupBy(*group_cols).agg(*aggs)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, a double with microsecond precision."""
    return (micros(later) - micros(earlier)) / F.lit(1_000_000.0)


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds, a double with microsecond precision."""
    return (micros(later) - micros(earlier)) / F.lit(1000.0)


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first n rows by ``order`` with ``rank`` 1..n.

    ``orderBy().limit(n)`` keeps a bounded top-n per partition
    (``TakeOrderedAndProject``); only those n rows are ranked in one task.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
