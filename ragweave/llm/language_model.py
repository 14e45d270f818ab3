"""Fluency of documents: pseudo-likelihood under a two-sided network.

Every word is masked in turn and predicted from the words on both sides of it,
in two steps. The network predicts the word's class: the most frequent words of
the corpus have one each, the others share classes by their ending. The word's
share of its class comes from a table of how often each word occurs, which
grows with the corpus. As a window is one of a bounded number of class triples,
the counts of all triples of all documents are the whole training set, and the
network is fitted to every word of the corpus at a cost that does not depend on
its size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.llm.text_arrays import TextSlice, mix, text_slices
from ragweave.session import checkpoint

OWN_CLASSES = 96
ENDING_CLASSES = 32
EDGE = OWN_CLASSES + ENDING_CLASSES
CLASSES = EDGE + 1
#: words that make up at least this share of all are looked up without a join
COMMON_SHARE = 2.0 ** -20


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in all documents, by its hash."""
    def count(batches):
        for batch in batches:
            hashes = [part.hashes() for part in text_slices(batch.column(0), fold_case=True)]
            words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return checkpoint(docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def frequent_words(words: DataFrame, most: int = OWN_CLASSES) -> np.ndarray:
    """Hashes of the most frequent of the counted ``words``, sorted."""
    rows = words.orderBy(F.desc("n"), "word").limit(most).toPandas()
    return np.sort(rows["word"].to_numpy(dtype=np.int64).view(np.uint64))


def window_triples(part: TextSlice, frequent: np.ndarray) -> np.ndarray:
    """One number per word of a slice for the classes left of it, of it and
    right of it; texts have an edge class on both sides."""
    hashes = part.hashes()
    last = part.data[part.end - 1].astype(np.uint64) if len(part.end) else np.zeros(0, np.uint64)
    before = part.data[np.maximum(part.end - 2, part.start)].astype(np.uint64) if len(part.end) else last
    kind = OWN_CLASSES + (mix(last << np.uint64(8) | before) % np.uint64(ENDING_CLASSES)).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        kind = np.where(frequent[at] == hashes, at, kind)
    left, right = np.append(EDGE, kind[:-1]), np.append(kind[1:], EDGE)
    filled = np.diff(part.words) > 0
    left[part.words[:-1][filled]] = EDGE
    right[part.words[1:][filled] - 1] = EDGE
    return (left * CLASSES + right) * CLASSES + kind


def count_windows(docs: DataFrame, frequent: np.ndarray, text_col: str = "text") -> np.ndarray:
    """Counts of all windows of all documents, as [left and right, middle]."""
    def count(batches):
        total = np.zeros(CLASSES ** 3, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0), fold_case=True):
                np.add.at(total, window_triples(part, frequent), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["window", "n"])

    rows = docs.select(text_col).mapInArrow(count, "window int, n long").groupBy("window").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CLASSES ** 3, dtype=np.float64)
    counts[rows["window"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(CLASSES ** 2, CLASSES)


@dataclass
class MaskedModel:
    """Natural log of each class's probability, for every pair of neighbours,
    and how many words of the corpus each class has."""

    frequent: np.ndarray
    log_probability: np.ndarray
    class_words: np.ndarray


def train_masked_model(counts: np.ndarray, frequent: np.ndarray, hidden: int = 32, steps: int = 300, rate: float = 0.02,
                       seed: int = 3) -> MaskedModel:
    """Fit embeddings of both neighbours, a hidden layer and a softmax with
    Adam. Without any words, all classes are equally likely."""
    rng = np.random.default_rng(seed)
    seen = np.flatnonzero(counts.sum(axis=1))
    n = (counts[seen] / max(counts.sum(), 1)).astype(np.float32)
    left, right = seen // CLASSES, seen % CLASSES
    w = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in
         (("left", (CLASSES, hidden)), ("right", (CLASSES, hidden)), ("out", (hidden, CLASSES)))}
    w["bias"] = np.log(counts.sum(axis=0) / max(counts.sum(), 1) + 1e-7).astype(np.float32)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}

    def predict(a, b):
        h = np.tanh(w["left"][a] + w["right"][b])
        z = h @ w["out"] + w["bias"]
        z -= z.max(axis=1, keepdims=True)
        return h, z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    for step in range(1, steps + 1 if len(seen) else 1):
        h, z = predict(left, right)
        d = np.exp(z) * n.sum(axis=1, keepdims=True) - n
        dh = (d @ w["out"].T) * (1 - h ** 2)
        grads = {"out": h.T @ d, "bias": d.sum(axis=0), "left": np.zeros_like(w["left"]), "right": np.zeros_like(w["right"])}
        np.add.at(grads["left"], left, dh)
        np.add.at(grads["right"], right, dh)
        for k, g in grads.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g ** 2 - v)
            w[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    pairs = np.arange(CLASSES ** 2)
    return MaskedModel(frequent, predict(pairs // CLASSES, pairs % CLASSES)[1].astype(np.float32).ravel(), counts.sum(axis=0))


def score_fluency(docs: DataFrame, model: MaskedModel, words: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_words, log_probability, mean_log_probability) per document:
    the sum of all its words' log-probabilities, and that sum per word. Null
    and blank texts have no word, sum 0 and a null mean.

    ``words`` are the counts of the corpus that the model was fitted to. A word
    has its share of its class; one that the corpus lacks counts as seen once.
    """
    least = (words.agg(F.sum("n")).first()[0] or 0) * COMMON_SHARE
    common = words.where(F.col("n") >= least).toPandas()
    hashes = common["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    log_class = np.log(model.class_words + 1)
    log_class[:OWN_CLASSES] = 0
    shared = docs.sparkSession.sparkContext.broadcast(
        (model, log_class, hashes[order], np.log(common["n"].to_numpy(dtype=np.float64))[order]))

    def score(batches):
        model, log_class, common, log_n = shared.value
        for batch in batches:
            for part in text_slices(batch.column(2), fold_case=True):
                windows, hashes, n = window_triples(part, model.frequent), part.hashes(), np.diff(part.words)
                kind = windows % CLASSES
                each = model.log_probability[windows] - log_class[kind]
                rare = kind >= OWN_CLASSES
                if len(common):
                    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                    found = rare & (common[at] == hashes)
                    each[found] += log_n[at[found]]
                    rare &= ~found
                sums = np.concatenate([[0.0], np.cumsum(each)])
                keys = batch.column(0).slice(part.first_row, len(part)).to_numpy()
                ids = batch.column(1).slice(part.first_row, len(part))
                # one row for the document, dealt by its key, and one for each word to be joined
                more = int(rare.sum())
                absent = np.repeat([False, True], [len(part), more])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([keys, np.repeat(keys, n)[rare]])),
                     pa.concat_arrays([ids, pa.nulls(more, ids.type)]),
                     pa.array(np.concatenate([n, np.zeros(more, n.dtype)]), mask=absent),
                     pa.array(np.concatenate([sums[part.words[1:]] - sums[part.words[:-1]], np.zeros(more)]), mask=absent),
                     pa.array(np.concatenate([mix(keys.view(np.uint64)), hashes[rare]]).view(np.int64))],
                    ["key", "id", "n_words", "part", "word"])

    kind = docs.schema[id_col].dataType.simpleString()
    parts = (docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), text_col)
             .mapInArrow(score, f"key long, id {kind}, n_words long, part double, word long"))
    # a word that occurs once adds log 1, as one that the table lacks
    rest = words.where((F.col("n") > 1) & (F.col("n") < least))
    total = (parts.join(rest, "word", "left").groupBy("key")
             .agg(F.max("id").alias("id"), F.max("n_words").alias("n_words"),
                  F.sum(F.coalesce("part", F.log("n"), F.lit(0.0))).alias("total")))
    return total.select(F.col("id").alias(id_col), "n_words", F.col("total").alias("log_probability"),
                        F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("mean_log_probability"))
