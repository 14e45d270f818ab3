"""Contents for web captures that only say "not modified".

A crawler that gets a 304 answer stores a revisit record without a body. Each
revisit takes its body from the latest earlier full response for the same
canonical URL, provided that the validators of the two agree.

One URL may own a large share of all captures, so captures are never grouped by
URL in one task. Slim rows are sorted over all tasks by URL and time; each
task carries the last response forward, and one row per task carries it
across the borders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragweave.session import checkpoint

#: headers that a 304 answer may bring up to date (names in lower case)
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, path, and the
    query's sorted parameters without tracking ones; no scheme or fragment."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"^$", "/")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                                  lambda x: (x != "") & ~x.rlike(r"^utm_")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _carry(batches):
    """Add the last full response of the same key to each row of a sorted
    partition; rows before the key's first response are open. The last row out
    tells the partition's last key and its response."""
    from pyspark import TaskContext

    task, key, last, first = TaskContext.get().partitionId(), None, None, None
    names = ["key", "record_id", "source_id", "task", "is_open", "is_end"]
    for batch in batches:
        keys, ids, full = batch.column(0), batch.column(1), batch.column(2).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        codes = keys.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        starts = np.append(True, codes[1:] != codes[:-1])
        n = np.arange(len(codes))
        begin = np.maximum.accumulate(np.where(starts, n, 0))
        seen = np.maximum.accumulate(np.where(full, n, -1))
        earlier = np.append(-1, seen[:-1])
        known = earlier >= begin
        source = ids.take(pa.array(np.where(known, earlier, 0), mask=~known)).to_pylist()
        head = keys[0].as_py()
        first = head if first is None else first
        if head == key and last is not None:
            for i in np.flatnonzero((begin == 0) & ~known):
                source[i] = last
        is_open = np.array([s is None for s in source]) & np.array([k == first for k in keys.to_pylist()])
        tail = keys[len(keys) - 1].as_py()
        if seen[-1] >= begin[-1]:
            last = ids[int(seen[-1])].as_py()
        elif tail != key:
            last = None
        key = tail
        yield pa.RecordBatch.from_arrays(
            [keys, ids, pa.array(source, ids.type), pa.array([task] * len(ids), pa.int32()), pa.array(is_open),
             pa.array([False] * len(ids))], names)
    if key is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([first, key]), pa.array([None, None], pa.int64()), pa.array([None, last], pa.int64()),
             pa.array([task, task], pa.int32()), pa.array([True, False]), pa.array([True, True])], names)


def latest_responses(captures: DataFrame) -> DataFrame:
    """(record_id, source_id): for each row of ``captures`` (key, captured_at,
    record_id long, is_full), the last full response of its key that is
    strictly earlier; of several at one time, the one with the largest id."""
    order = ["key", "captured_at", "is_full", "record_id"]
    slim = captures.select("key", "captured_at", "record_id", "is_full").where("key is not null")
    filled = checkpoint(slim.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "record_id", "is_full")
                        .mapInArrow(_carry, "key string, record_id long, source_id long, task int, is_open boolean, is_end boolean"))
    # one border row for each end of a task's rows
    borders = filled.where("is_end").withColumn(
        "carried", F.last("source_id", ignorenulls=True).over(
            Window.partitionBy("key").orderBy("task", F.desc("is_open")).rowsBetween(Window.unboundedPreceding, -1)))
    carried = borders.where("is_open").select("task", "carried")
    rows = filled.where("not is_end").join(carried, "task", "left")
    return rows.select("record_id", F.when(F.col("is_open"), F.col("carried")).otherwise(F.col("source_id")).alias("source_id"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Give every revisit its body.

    ``captures``: record_id long (unique), url, captured_at timestamp, status
    int, headers map<string,string> with names in lower case, body. Returns
    record_id, url, captured_at, outcome, source_id, headers, body. Outcomes:
    ``response`` (not a revisit), ``resolved``, ``changed`` (a validator
    differs, so the body is unknown) and ``missing`` (no earlier response, or
    no URL). Resolved headers are the response's, updated with what a 304 may
    send. Other columns play no part.
    """
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    source = captures.select("record_id", "url", "captured_at", "status", "headers", "body", full.alias("is_full"),
                             canonical_url(F.col("url")).alias("key"))
    found = latest_responses(source.where("is_full or status = 304"))
    revisits = source.where("status = 304").drop("body", "is_full", "key", "status").join(found, "record_id", "left")
    responses = source.where("is_full").select(F.col("record_id").alias("source_id"), F.col("headers").alias("stored"), "body")
    joined = revisits.join(responses, "source_id", "left")
    agree = F.lit(True)
    for name in ("etag", "last-modified"):
        new, old = F.col("headers")[name], F.col("stored")[name]
        if name == "etag":  # weak and strong tags of one version compare equal
            new, old = F.regexp_replace(new, "^W/", ""), F.regexp_replace(old, "^W/", "")
        agree = agree & F.coalesce(new == old, F.lit(True))
    outcome = F.when(F.col("stored").isNull() & F.col("body").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    sent = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, v: k.isin(PERMITTED))
    kept = F.map_filter(F.coalesce("stored", F.create_map().cast("map<string,string>")), lambda k, v: ~F.map_contains_key(sent, k))
    resolved = joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", "source_id",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, sent)).otherwise(F.col("headers")).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("body")).alias("body"))
    others = source.where("status is null or status <> 304").select(
        "record_id", "url", "captured_at", F.lit("response").alias("outcome"), F.lit(None).cast("long").alias("source_id"), "headers", "body")
    return others.unionByName(resolved)
