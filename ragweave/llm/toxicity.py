"""Toxicity scores from a subsequence string kernel.

The kernel of two words counts the letter triples that both contain in order,
gaps allowed, each weighted by ``DECAY`` to the power of its span. A word with
inserted, doubled or separated letters thus stays close to the plain one. A
linear support vector machine is trained in the space spanned by a few hundred
landmark words (the Nyström approximation).

Labels are given per document and are passed on to its sentences. A sentence
is as toxic as its worst word; as few sentences of a toxic document are toxic,
training alternates between picking each toxic document's worst word and
refitting, against the worst words of clean sentences. It starts from words
that toxic documents use after many different words and clean ones do not, so
copies of one document count once; a toxic document joins in once one of its
words scores above zero.

A kernel with finitely many triples is a plain dot product, so the fitted
machine folds into one weight per (hashed) triple, and scoring a word costs a
few table look-ups.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ragweave.llm.text_arrays import TextSlice, WordValues, text_slices

DECAY = 0.7
SPAN = 6
BITS = 17
WINDOW = 24
_PAIRS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
_SENTENCE_END = re.compile(r"[.!?\n]+\s*")


def _windows(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words in lower case with a mark at both ends; long ones in overlapping
    windows. Also the word that each window belongs to."""
    marked = [f"\x02{w.lower()}\x03" for w in words]
    if all(len(w) <= WINDOW for w in marked):
        return marked, np.arange(len(marked))
    cut = [(w[k:k + WINDOW], i) for i, w in enumerate(marked) for k in range(0, max(len(w) - WINDOW // 2, 1), WINDOW // 2)]
    return [w for w, _ in cut], np.array([i for _, i in cut])


def _triples(windows: list[str]):
    """(rows, hashed triples, weights) of equally long groups of windows; the
    weights are scaled by the norm of a word of that length."""
    lengths = np.array([len(w) for w in windows])
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        text = "".join(windows[i] for i in rows)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(rows), n)
        found, weights = [], []
        for a, b in _PAIRS:
            if n > b:
                x, y, z = codes[:, :n - b], codes[:, a:a + n - b], codes[:, b:]
                found.append(((x * np.uint32(0x9E3779B1) + y) * np.uint32(0x85EBCA77) + z) * np.uint32(0xC2B2AE3D) >> np.uint32(32 - BITS))
                weights.append(np.full(n - b, DECAY ** (b + 1), dtype=np.float32))
        if found:
            weights = np.concatenate(weights)
            yield rows, np.concatenate(found, axis=1), weights / np.sqrt((weights ** 2).sum())


def _features(words: list[str], table: np.ndarray) -> np.ndarray:
    """Sum of ``table``'s rows over each word's triples; a long word takes the
    largest value of its windows."""
    windows, owner = _windows(words)
    out = np.zeros((len(windows), *table.shape[1:]), dtype=np.float32)
    for rows, triples, weights in _triples(windows):
        for column, weight in enumerate(weights):
            out[rows] += weight * table[triples[:, column]]
    if len(windows) == len(words):
        return out
    best = np.full((len(words), *table.shape[1:]), -np.inf, dtype=np.float32)
    np.maximum.at(best, owner, out)
    return best


@dataclass
class ToxicityModel:
    """One weight per hashed letter triple, and the logistic curve that turns
    a text's worst word into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def words(self, words: list[str]) -> np.ndarray:
        return _features(words, self.weights)

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Linear SVM with squared hinge loss, by Newton steps on its margin set."""
    w = np.zeros(x.shape[1] + 1)
    for _ in range(30):
        square, target = ridge * np.eye(len(w)), np.zeros(len(w))
        for k in range(0, len(x), 1024):  # some rows at a time, as this runs beside Spark's driver
            part = np.hstack([x[k:k + 1024], np.ones((len(x[k:k + 1024]), 1))]).astype(np.float64)
            inside = y[k:k + 1024] * (part @ w) < 1
            weighed = part[inside] * cost[k:k + 1024][inside, None]
            square += weighed.T @ part[inside]
            target += weighed.T @ y[k:k + 1024][inside]
        step = np.linalg.solve(square, target)
        if np.allclose(step, w, atol=1e-6):
            break
        w = step
    return w


def _logistic(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that fit the labels, by damped Newton steps; targets
    are drawn in slightly so that a clean split keeps the curve finite."""
    pos, neg = max((label == 1).sum(), 1), max((label == 0).sum(), 1)
    target = np.where(label == 1, (pos + 1) / (pos + 2), 1 / (neg + 2))
    weight = np.where(label == 1, 0.5 / pos, 0.5 / neg)
    x, w = np.stack([score, np.ones_like(score)], axis=1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (weight * (target - p)) - 1e-6 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def train_toxicity(sample: pd.DataFrame, landmarks: int = 128, rounds: int = 4, seed: int = 7) -> ToxicityModel:
    """Fit on (text, label) rows, label 1 for toxic. With only one of the two
    labels, every text gets that label's probability (0.5 with no rows)."""
    rng = np.random.default_rng(seed)
    labels = sample["label"].to_numpy(dtype=int)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, 0.0 if not len(labels) else (10.0 if labels[0] else -10.0))
    index = {"": 0}
    bags, contexts = [], ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
    for text, label in zip(sample["text"], labels):
        numbers = []
        for sentence in _SENTENCE_END.split(text):
            numbers.append(0)  # no word: the start of a sentence
            numbers += [index.setdefault(w, len(index)) for w in sentence.lower().split()]
        numbers = np.array(numbers, dtype=np.int64)
        bags.append(np.setdiff1d(numbers, [0]))
        contexts[label].append(np.unique(numbers[:-1] << 32 | numbers[1:]))
    words = list(index)
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    flat = np.concatenate(bags) if bags else np.zeros(0, np.int64)
    clean, toxic = (np.bincount(np.unique(np.concatenate(seen)) & 0xFFFFFFFF, minlength=len(words)) for seen in contexts)
    clean[0] = toxic[0] = 0
    value = toxic - 1.5 - 3 * clean * (labels == 1).sum() / (labels == 0).sum()

    marks = np.argsort(-value, kind="stable")[:landmarks // 2]
    others = np.flatnonzero(clean > 0)
    marks = np.unique(np.concatenate([marks, rng.permutation(others)[:landmarks // 2]]))
    table = np.zeros((1 << BITS, len(marks)), dtype=np.float32)
    windows, mark = _windows([words[i] for i in marks])
    for rows, triples, weights in _triples(windows):
        for column, weight in enumerate(weights):
            np.add.at(table, (triples[:, column], mark[rows]), weight)
    kernel = _features([words[i] for i in marks], table)
    size, turn = np.linalg.eigh((kernel + kernel.T) / 2)
    keep = size > 1e-3 * size.max()
    project = (turn[:, keep] / np.sqrt(size[keep])).astype(np.float32)

    def bag_best(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((score[flat], owner))
        last = np.flatnonzero(np.diff(np.append(owner[order], -1)))
        return owner[order][last], flat[order][last]

    background = np.union1d(rng.permutation(others)[:4000], np.argsort(-clean, kind="stable")[:4000])
    score, hard = value, np.zeros(0, np.int64)
    for _ in range(rounds):
        bag, worst = bag_best(score)
        positive = worst[(labels[bag] == 1) & (score[worst] > 0) & (value[worst] > -1)]
        hard = np.union1d(hard, worst[labels[bag] == 0])
        chosen, times = np.unique(positive, return_counts=True)
        use = np.concatenate([chosen, np.setdiff1d(np.union1d(hard, background), chosen)])
        y = np.where(np.arange(len(use)) < len(chosen), 1.0, -1.0)
        cost = np.concatenate([np.minimum(times, 20), np.ones(len(use) - len(chosen))])
        x = np.concatenate([_features([words[i] for i in use[k:k + 2000]], table) @ project for k in range(0, len(use), 2000)])
        w = _fit_svm(x, y, cost)
        folded = (table @ (project @ w[:-1].astype(np.float32))).astype(np.float32)
        score = np.concatenate([_features(words[k:k + 10_000], folded) for k in range(0, len(words), 10_000)])
        score += np.float32(w[-1])
    bag, worst = bag_best(score)
    slope, offset = _logistic(score[worst].astype(np.float64), labels[bag])
    return ToxicityModel(folded, slope, offset + slope * float(w[-1]))


def _spelled_out(part: TextSlice) -> list[tuple[int, str]]:
    """(row, word) for runs of three or more single letters set apart."""
    single = np.concatenate([[False], part.end - part.start == 1, [False]])
    first, last = np.flatnonzero(single[1:] & ~single[:-1]), np.flatnonzero(single[:-1] & ~single[1:])
    long = last - first >= 3
    found = []
    for a, b in zip(first[long].tolist(), last[long].tolist()):
        for row in range(int(np.searchsorted(part.words, a, "right")) - 1, int(np.searchsorted(part.words, b, "left"))):
            x, y = max(a, part.words[row]), min(b, part.words[row + 1])
            if y - x >= 3:
                found.append((row, "".join(part.string(part.start[k], part.end[k]) for k in range(x, y))))
    return found


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: Sequence[str] = ("doc_id",),
                   score_col: str = "toxicity") -> DataFrame:
    """Columns ``keep`` and the probability that each whole text is toxic.

    Null and blank texts have no word and score 0. Rows are scored one by one:
    repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*keep)
    place = keep.index(text_col) if text_col in keep else len(keep)
    read = kept if text_col in keep else docs.select(*keep, text_col)

    def score(batches):
        model = shared.value
        values = WordValues(model.words)
        for batch in batches:
            scores = []
            for part in text_slices(batch.column(place)):
                worst, found = np.full(len(part), -np.inf, dtype=np.float64), values(part)
                filled = np.flatnonzero(np.diff(part.words))
                if len(filled):
                    worst[filled] = np.maximum.reduceat(found, part.words[:-1][filled])
                apart = _spelled_out(part)
                if apart:
                    np.maximum.at(worst, [r for r, _ in apart], model.words([w for _, w in apart]))
                scores.append(np.where(np.isfinite(worst), model.probability(np.where(np.isfinite(worst), worst, 0)), 0.0))
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(scores)], [*keep, score_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return read.mapInArrow(score, f"{schema}, `{score_col}` double")
