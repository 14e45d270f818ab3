"""Near-duplicate documents: a set-similarity join with adaptive prefixes.

A document is its set of distinct five-word shingles. Two documents whose
sets have a Jaccard similarity of at least ``min_percent`` share tokens among
the first few of each set when both are sorted by one global order, rare
shingles first. A prefix lengthened by ``m - 1`` tokens must share ``m``; each
document picks the ``m`` with the least estimated cost of reading posting
lists and checking candidates. Every candidate is then checked exactly, on
whole texts.

Large groups of copies are not expanded into pairs. Equal sets form one class
first. Then every class is compared with one central class that it shares
tokens with, and only pairs that are still in different components are
generated after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragweave.llm.components import connected_components
from ragweave.llm.text_arrays import distinct_per_row, text_slices, window_hashes
from ragweave.session import checkpoint, short_lived_shuffles, stored

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SKETCH_BITS = 20
MAX_MATCHES = 4


def _shingles(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distinct shingle hashes, their bounds) per slice of texts."""
    for part in text_slices(column, fold_case=True):
        hashes, bounds = window_hashes(part.hashes(), part.words, words, whole_if_short=True)
        yield part.first_row, *distinct_per_row(hashes, bounds)


def shingle_counts(docs: DataFrame, text_col: str = "text", words: int = SHINGLE_WORDS,
                   bits: int = SKETCH_BITS) -> np.ndarray:
    """Counts of all shingles of all documents in ``2**bits`` hash buckets.

    The sketch has a fixed size, so it may be collected. It only orders the
    shingles: collisions cost time, never a link.
    """
    def count(batches):
        total = np.zeros(1 << bits, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0), fold_case=True):
                hashes, _ = window_hashes(part.hashes(), part.words, words, whole_if_short=True)
                total += np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    rows = (docs.select(text_col).mapInArrow(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(1 << bits, dtype=np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def choose_matches(weights: np.ndarray, first: int, most: int, size: int) -> int:
    """How many shared prefix tokens to ask for, 1 to ``most``.

    ``weights`` are the expected posting-list lengths in prefix order and
    ``first`` is the plain prefix's length. Asking for ``m`` reads ``m - 1``
    more lists, and at most 1/m of what the lists hold is left to check, at a
    cost that follows the set's size.
    """
    lists = np.cumsum(weights[:first + most - 1])[first - 1:]
    m = np.arange(1, len(lists) + 1)
    return int(np.argmin(lists + lists / m * (1 + size / 64))) + 1


def signatures(docs: DataFrame, counts: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
               words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: n_shingles, its set's class, novelty, needed
    matches and prefix. Equal sets have equal classes. Novelty is the share of
    rare shingles in 1/65,536: of the sets that share a token, the one with the
    least is a central one. Empty sets have a null class and no prefix."""
    bits = int(np.log2(len(counts)))
    floor = float(counts.mean())
    rare = floor + 4 * np.sqrt(floor) + 1

    def sign(batches):
        for batch in batches:
            ids, prints = batch.column(0), batch.column(2)
            for row, hashes, bounds in _shingles(batch.column(1), words):
                weight = counts[(hashes >> np.uint64(64 - bits)).astype(np.int64)]
                sizes, classes, novelties, needs, prefixes = [], [], [], [], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    n = int(b - a)
                    sizes.append(n)
                    if not n:
                        classes.append(None), novelties.append(0), needs.append(0), prefixes.append(None)
                        continue
                    own, df = hashes[a:b], weight[a:b]
                    overlap = -(-min_percent * n // 100)
                    first = n - overlap + 1
                    order = np.lexsort((own, df))[:first + MAX_MATCHES - 1]
                    m = choose_matches(np.maximum(df[order] - floor, 0) + 1, first, min(MAX_MATCHES, overlap), n)
                    order = order[:first + m - 1]
                    novelties.append(65_536 * np.count_nonzero(df <= rare) // n)
                    key = int(np.bitwise_xor.reduce(own * (own | np.uint64(1)))) ^ (n * 0x9E3779B97F4A7C15 % (1 << 64))
                    classes.append(key - (1 << 63))
                    needs.append(m)
                    prefixes.append(own[order].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(sizes)), prints.slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                     pa.array(novelties, pa.int32()), pa.array(needs, pa.int32()), pa.array(prefixes, pa.list_(pa.int64()))],
                    ["id", "print", "n_shingles", "class", "novelty", "needs", "prefix"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("print"))
            .mapInArrow(sign, "id long, print long, n_shingles long, class long, novelty int, needs int, prefix array<long>"))


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int = SHINGLE_WORDS,
                  min_percent: int = MIN_PERCENT) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose texts are similar, checked exactly.
    ``texts`` holds one text per class."""
    left = texts.select(F.col("class").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("class").alias("b"), F.col("text").alias("text_b"))

    def check(batches):
        for batch in batches:
            sets = [[], []]
            for side, column in enumerate(("text_a", "text_b")):
                for _, hashes, bounds in _shingles(batch.column(column), words):
                    sets[side] += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            keep = []
            for x, y in zip(*sets):
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(both > 0 and 100 * both >= min_percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(id, n_shingles, component_id, print, is_first) for every row of ``docs``.

    ``component_id`` is the smallest id that a row reaches over links between
    similar texts, itself included. Null and blank texts have no shingles and
    link with nothing, not even each other. Repeated rows and ids are kept;
    rows that share an id and a text share a component. A row with a null id takes
    part like any other; its component is null where no row of its group has an id.
    ``print`` is a hash of the text, and ``is_first`` marks one (id, print) of each
    group, the smallest, and every row without shingles: the rows to keep if one text
    of each group is to stay. Other columns of ``docs`` play no part.
    """
    with short_lived_shuffles(docs.sparkSession):
        signed, groups = _groups(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                                 words, min_percent)
    labelled = (signed.select("id", "n_shingles", "class", "print")
                .join(groups.withColumnRenamed("node", "class"), "class", "left")
                .withColumn("component", F.coalesce("component", "class")))
    return _smallest_ids(labelled)


def _groups(source: DataFrame, words: int, min_percent: int) -> tuple[DataFrame, DataFrame]:
    """Signatures of all rows, and the component of every linked class."""
    counts = shingle_counts(source, "text", words)
    signed = stored(signatures(source, counts, "id", "text", words, min_percent), "near_duplicates")
    postings = (signed.where("class is not null")
                .select("class", "novelty", F.col("n_shingles").cast("int").alias("n"), "needs",
                        F.posexplode("prefix").alias("place", "token")))
    shared = (postings.groupBy("token")
              .agg(F.min("class").alias("low"), F.max("class").alias("high"), F.min(F.struct("novelty", "class")).alias("hub"))
              .where("low <> high").select("token", F.col("hub.class").alias("hub"), F.col("hub.novelty").alias("hub_novelty")))
    shared = stored(postings.drop("novelty").join(shared, "token").dropDuplicates(["token", "class"]), "near_duplicates")

    members = signed.join(shared.select("class").distinct(), "class", "left_semi")
    # rows without an id go by their text's hash here
    named = F.coalesce("id", "print").alias("name")
    chosen = members.groupBy("class").agg(F.min(F.struct(named, "print")).alias("row")).select("class", "row.*")
    texts = stored(source.withColumn("print", F.xxhash64("text")).select(named, "print", "text").join(chosen, ["name", "print"])
                   .dropDuplicates(["name", "print"]).select("class", "text"), "near_duplicates")

    nearest = (shared.where("class <> hub").groupBy("class", "hub", "hub_novelty").agg(F.count("*").alias("n"))
               .groupBy("class").agg(F.max_by("hub", F.struct("n", -F.col("hub_novelty"), "hub")).alias("hub")))
    links = checkpoint(similar_pairs(nearest.select(F.col("class").alias("a"), F.col("hub").alias("b")),
                                     texts, words, min_percent))
    groups = connected_components(links)

    grouped = (shared.join(groups.withColumnRenamed("node", "class"), "class", "left")
               .withColumn("component", F.coalesce("component", "class")))
    open_tokens = (grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low <> high").select("token"))
    # two sets in different components can share no other tokens than open ones,
    # so a token's rank among them bounds the matches before it
    rank = F.row_number().over(Window.partitionBy("class").orderBy("place"))
    rest = checkpoint(grouped.join(open_tokens, "token", "left_semi")
                      .select("token", "class", "component", "n", "needs", "place", rank.alias("rank")))
    x, y = rest.alias("x"), rest.alias("y")
    needs = F.least("x.needs", "y.needs")
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    most = left + F.least(needs, "x.rank", "y.rank") - 1
    candidates = (
        x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") < F.col("y.component"))
               & (100 * F.least("x.n", "y.n") >= min_percent * F.greatest("x.n", "y.n"))
               & ((100 + min_percent) * most >= min_percent * (F.col("x.n") + F.col("y.n"))))
        .groupBy(F.col("x.class").alias("a"), F.col("y.class").alias("b"))
        .agg(F.count("*").alias("matches"), F.first(needs).alias("needs"))
        .where("matches >= needs").select("a", "b"))
    links = links.unionByName(similar_pairs(candidates, texts, words, min_percent))
    groups = connected_components(links)
    return signed, groups


def _smallest_ids(labelled: DataFrame) -> DataFrame:
    """Name each group after its smallest document id, and mark its first row."""
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "print")
    first = labelled.where("component is not null").groupBy("component").agg(F.min(row).alias("first"))
    return (labelled.join(first, "component", "left")
            .select("id", "n_shingles", F.coalesce("first.id", "id").alias("component_id"), "print",
                    (F.col("first").isNull() | F.col("first").eqNullSafe(row)).alias("is_first")))
