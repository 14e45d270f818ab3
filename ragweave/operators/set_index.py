"""Blocks of an inverted index over sets of features, and top-k search in them.

A block holds some ten thousand documents in a few compact arrays. Its documents
stand by set size, smallest first. A feature that many of them have is a row of bits, any
other one a list of places. For a query, the counts of shared features are sums of
such rows. The k-th score found so far says how many features a
document of each size must share to come in, so only few are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa

INDEX_SCHEMA = ("_first long, _sizes binary, _nos binary, _common binary, _bits binary, "
                "_terms binary, _ends binary, _places binary, _rows array<long>")
# A row of bits is smaller than two bytes a place from this share of documents on.
_COMMON_SHARE = 1 / 16
# The smallest documents of a block, scored first to find a k-th score.
_SEEDS = 1024
# The part of a millionth by which limits are widened against rounding.
_SLACK = 1e-3


def round6_units(x: np.ndarray) -> np.ndarray:
    """``x`` (non-negative) rounded half-up to 6 decimals, in millionths.

    Spark rounds the shortest decimal form of a double, so values whose
    binary product with 10^6 lands next to a half are decided on that
    decimal form; all others round in one vectorised step.
    """
    y = x * 1e6
    units = np.floor(y + 0.5)
    near = np.abs(y - np.floor(y) - 0.5) < 1e-6
    if near.any():
        units[near] = [float(Decimal(repr(float(v))).quantize(
            Decimal("0.000001"), rounding=ROUND_HALF_UP) * 1000000) for v in x[near]]
    return units.astype(np.int64)


def _sets(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Set sizes (null: 0) and all features in one array."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    sizes = [c.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for c in chunks]
    features = [c.flatten().to_numpy(zero_copy_only=False) for c in chunks]
    return np.concatenate([np.zeros(0, np.int64), *sizes]).astype(np.int64), np.concatenate([np.zeros(0, np.int64), *features]).astype(np.int64)


def _pack(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One index row from the documents ``_no, _row, _f`` of a block."""
    docs = pa.Table.from_batches(parts)
    nos = docs["_no"].to_numpy()
    sizes, features = _sets(docs["_f"])
    order = np.argsort(sizes, kind="stable")
    place = np.empty(len(nos), np.int64)
    place[order] = np.arange(len(nos))
    terms, of = np.unique(features, return_inverse=True)
    counts = np.bincount(of, minlength=len(terms))
    postings = np.sort(of * len(nos) + np.repeat(place, sizes))
    of, places = np.divmod(postings, len(nos))
    common = counts > _COMMON_SHARE * len(nos)
    is_common = common[of]
    rows = np.zeros((int(common.sum()), len(nos)), np.uint8)
    rows[(np.cumsum(common) - 1)[of[is_common]], places[is_common]] = 1
    arrays = {"_sizes": sizes[order].astype(np.int32), "_nos": nos[order], "_common": terms[common], "_bits": np.packbits(rows, axis=1),
              "_terms": terms[~common], "_ends": np.cumsum(counts[~common]), "_places": places[~is_common].astype(np.uint16)}
    return pa.RecordBatch.from_pydict({"_first": pa.array([int(nos.min())], pa.int64())}
                                      | {name: pa.array([a.tobytes()], pa.binary()) for name, a in arrays.items()}
                                      | {"_rows": pa.array([docs["_row"].to_numpy()], pa.list_(pa.int64()))})


def index_documents(block_docs: int):
    """Turns documents ``_no, _row, _f`` into index rows of at most ``block_docs``
    documents with neighbouring numbers. ``_rows`` lists their ``_row`` by number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            block = batch.column("_no").to_numpy() // block_docs
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if held and block[a] != current:
                    yield _pack(held)
                    held = []
                current = block[a]
                held.append(batch.slice(a, b - a))
        if held:
            yield _pack(held)

    return run


class _Block:
    """An index row, with the features of all queries looked up in it."""

    def __init__(self, row: dict, features: np.ndarray, query_of: np.ndarray, n_queries: int, k: int):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.sizes, self.nos = read("_sizes", np.int32).astype(np.float64), read("_nos", np.int64)
        n = len(self.nos)
        self.ends, self.places = np.concatenate([[0], read("_ends", np.int64)]), read("_places", np.uint16)
        shared = np.zeros(n_queries, np.int64)
        self.found = []
        for terms in (read("_common", np.int64), read("_terms", np.int64)):
            at = np.minimum(np.searchsorted(terms, features), max(len(terms) - 1, 0))
            hit = terms[at] == features if len(terms) else np.zeros(len(features), bool)
            counts = np.bincount(query_of[hit], minlength=n_queries)
            shared += counts
            self.found.append([at[hit], np.concatenate([[0], np.cumsum(counts)])])
        self.shared = shared
        used, self.found[0][0] = np.unique(self.found[0][0], return_inverse=True)
        bits = read("_bits", np.uint8).reshape(-1, -(-n // 8))
        self.rows = np.unpackbits(bits[used], axis=1, count=n)
        self.is_seed = np.zeros(n, bool)
        self.is_seed[:_SEEDS] = True
        self.is_seed[np.argsort(self.nos, kind="stable")[:k]] = True
        self.seeds = np.flatnonzero(self.is_seed)

    def counts(self, query: int, end: int) -> np.ndarray:
        """Features shared with each of the ``end`` smallest documents."""
        (rows, row_at), (terms, term_at) = self.found
        total = np.zeros(end, np.uint8 if self.shared[query] < 256 else np.int64)
        for row in rows[row_at[query]:row_at[query + 1]]:
            total += self.rows[row, :end]
        for term in terms[term_at[query]:term_at[query + 1]]:
            places = self.places[self.ends[term]:self.ends[term + 1]]
            total[places[:np.searchsorted(places, end)]] += 1
        return total


def search(k: int, sizes: np.ndarray, features: np.ndarray, index: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Per query the scores, in millionths, and numbers of its k best documents;
    equal scores go to the smaller number. Places left over hold -1."""
    n = len(sizes)
    best, best_nos = np.full((n, k), -1, np.int64), np.full((n, k), -1, np.int64)
    query_of = np.repeat(np.arange(n), sizes)
    needed = np.arange(1, sizes.max(initial=0) + 1)
    squares, small = needed.astype(np.float64) ** 2, needed[:255].astype(np.uint8)

    def add(query, block, at, shared):
        score = shared / np.sqrt(np.maximum(sizes[query] * block.sizes[at], 1.0))
        if len(at) > 4 * k:
            # rounding keeps the order, so only these can be among the k best
            top = np.flatnonzero(score >= np.partition(score, -k)[-k] - 1e-6)
            at, score = at[top], score[top]
        units = np.concatenate([best[query], round6_units(score)])
        nos = np.concatenate([best_nos[query], block.nos[at]])
        order = np.lexsort((nos, -units))[:k]
        best[query], best_nos[query] = units[order], nos[order]

    # numbers grow from block to block, so later documents must beat the k-th score
    for row in sorted(index, key=lambda r: r["_first"]):
        block = _Block(row, features, query_of, n, k)
        fits = np.maximum(block.shared, block.sizes[0])
        reach = block.shared / np.sqrt(np.maximum(sizes * fits, 1.0)) * 1e6
        for query in np.flatnonzero((best[:, -1] < 0) | (reach >= best[:, -1] + 0.5 - _SLACK)):
            kth, total, more = best[query, -1], None, 0.5
            if kth < 0:
                total = block.counts(query, len(block.nos))
                add(query, block, block.seeds, total[block.seeds])
                kth = best[query, -1]
                if kth < 0 or not block.shared[query]:
                    continue
                more = -0.5 if kth > 0 else 0.5
            # documents before ends[i] come in with i + 1 shared features
            most = block.shared[query]
            least = (kth + more - _SLACK) / 1e6
            ends = block.sizes.searchsorted(squares[:most] / (sizes[query] * least * least), "right")
            end = ends[-1]
            if not end:
                continue
            lengths = ends.copy()
            lengths[1:] -= ends[:-1]
            asked = (small if most < 256 else needed)[:most].repeat(lengths)
            is_new = total is None
            total = block.counts(query, end) if is_new else total[:end]
            at = (total >= asked).nonzero()[0]
            if not is_new:
                at = at[~block.is_seed[at]]
            if len(at):
                add(query, block, at, total[at])
    return best, best_nos


def search_group(k: int, qid: str):
    """Top-k of one block of queries in one group of index rows."""

    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        sizes, features = _sets(queries["_f"])
        best, nos = search(k, sizes, features, index.drop_columns(["_qb", "_dg"]).to_pylist())
        kept = best >= 0
        ends = pa.array(np.concatenate([[0], np.cumsum(kept.sum(axis=1))]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(a[kept], pa.int64())) for a in (best, nos)]
        return pa.table([queries[qid], *lists], names=[qid, "_units", "_nos"])

    return run
