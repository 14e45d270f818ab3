"""Document quality from gated attention over passages.

A document is a bag of passages of ``PASSAGE_WORDS`` words, encoded by how
kinds of characters follow each other and how often words repeat at once. Only
documents have labels. The network learns both what a passage says about
quality and how much weight it deserves; the weighted mean of all passages of
the whole text gives the score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ragweave.llm.text_arrays import TextSlice, text_slices

PASSAGE_WORDS = 64
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\f\v", "\n",
          ".,;:", "!?", "#*$%&|<>@^~=+\\_{}[]", "\"'()-/`"]
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
for _i, _chars in enumerate(_KINDS):
    _KIND[[ord(c) for c in _chars]] = _i
_N = len(_KINDS) + 1
FEATURES = _N * _N + 6


def encode_passages(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a slice, and each row's first passage."""
    counts = -(-np.diff(part.words) // PASSAGE_WORDS)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    total = int(bounds[-1])
    if not total:
        return np.zeros((0, FEATURES), np.float32), bounds
    first = np.repeat(part.words[:-1] - bounds[:-1] * PASSAGE_WORDS, counts) + np.arange(total) * PASSAGE_WORDS
    words = np.diff(np.append(first, len(part.start)))
    byte = part.start[first]
    length = np.diff(np.append(byte, len(part.data)))
    kind = _KIND[part.data[byte[0]:]]
    follows = np.append(kind[1:], 0)
    owner = np.repeat(np.arange(total) * (_N * _N), length)
    pairs = np.bincount(owner + kind * _N + follows, minlength=total * _N * _N).reshape(total, _N * _N)
    hashes, again = part.hashes(), []
    passage = np.repeat(np.arange(total), words)
    for back in (1, 2, 3, 4):
        same = np.flatnonzero(hashes[back:] == hashes[:-back]) + back
        again.append(np.bincount(passage[same], minlength=total) / words)
    size = np.bincount(passage, weights=part.end - part.start, minlength=total) / words
    out = np.concatenate([np.sqrt(pairs / length[:, None]), np.stack([*again, size / 10, words / PASSAGE_WORDS], axis=1)], axis=1)
    return out.astype(np.float32), bounds


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the rows of each bag; bags may not be empty."""
    return np.add.reduceat(values, bounds[:-1], axis=0)


@dataclass
class QualityModel:
    """Weights of the encoder, the gated attention and the output."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags without empty ones, with what training needs."""
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_b"])
        t, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        logit = (t * g) @ w["weigh"]
        sizes = np.diff(bounds)
        e = np.exp(logit - np.repeat(np.maximum.reduceat(logit, bounds[:-1]), sizes))
        a = e / np.repeat(_sums(e, bounds), sizes)
        z = _sums(h * a[:, None], bounds)
        p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["out_b"], -30, 30)))
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": p}

    def score(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row; a text without a word scores 0."""
        out = np.zeros(len(bounds) - 1)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            out[filled] = self.forward(x, np.append(bounds[filled], bounds[-1]))["p"]
        return out


def train_quality(sample: pd.DataFrame, hidden: int = 32, steps: int = 800, batch: int = 256, rate: float = 5e-3,
                  seed: int = 5) -> QualityModel:
    """Fit on (text, label) rows with Adam. With only one label among them,
    texts score about that label; with no rows, 0.5."""
    rng = np.random.default_rng(seed)
    w = {"encode": rng.normal(0, 0.2, (FEATURES, hidden)), "encode_b": np.zeros(hidden),
         "attend": rng.normal(0, 0.2, (hidden, hidden)), "gate": rng.normal(0, 0.2, (hidden, hidden)),
         "weigh": rng.normal(0, 0.2, hidden), "out": np.zeros(hidden), "out_b": np.zeros(1)}
    model = QualityModel(w)
    bags, labels = [], []
    if len(sample):
        row = 0
        for part in text_slices(pa.array(sample["text"], pa.string()), slice_bytes=1 << 17):
            x, bounds = encode_passages(part)
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b > a:
                    bags.append(x[a:b]), labels.append(float(sample["label"].iloc[row]))
                row += 1
    labels = np.array(labels)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    for step in range(1, steps + 1 if bags else 1):
        pick = rng.integers(0, len(bags), batch)
        x, y = np.concatenate([bags[i] for i in pick]), labels[pick]
        sizes = np.array([len(bags[i]) for i in pick])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        f = model.forward(x, bounds)
        d = (f["p"] - y) / batch
        dz = d[:, None] * w["out"]
        wide = np.repeat(dz, sizes, axis=0)
        da = (wide * f["h"]).sum(axis=1)
        ds = f["a"] * (da - np.repeat(_sums(f["a"] * da, bounds), sizes))
        dt = ds[:, None] * w["weigh"] * f["g"] * (1 - f["t"] ** 2)
        dg = ds[:, None] * w["weigh"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (wide * f["a"][:, None] + dt @ w["attend"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        grads = {"out": f["z"].T @ d, "out_b": d.sum(keepdims=True), "weigh": (f["t"] * f["g"]).T @ ds,
                 "attend": f["h"].T @ dt, "gate": f["h"].T @ dg, "encode": x.T @ dh, "encode_b": dh.sum(axis=0)}
        for k, g in grads.items():
            m, v = moments[k]
            m += 0.1 * (g + 1e-5 * w[k] - m)
            v += 0.01 * (g ** 2 - v)
            w[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: Sequence[str] = ("doc_id",),
                  score_col: str = "quality") -> DataFrame:
    """Columns ``keep`` and the probability that each whole text is good.

    Null and blank texts score 0. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*keep)
    place = keep.index(text_col) if text_col in keep else len(keep)
    read = kept if text_col in keep else docs.select(*keep, text_col)

    def score(batches):
        for batch in batches:
            scores = [shared.value.score(*encode_passages(part)) for part in text_slices(batch.column(place))]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(scores)], [*keep, score_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return read.mapInArrow(score, f"{schema}, `{score_col}` double")
