"""Benchmark passages in documents, found by greedy string tiling.

Runs of ``SEED_WORDS`` words that a document shares with a passage are the
seeds. Seeds that continue each other join into matches; the longest match is
marked first, what overlaps it is cut back, and so on until no match of that
length is left. The marked share of the passage is its coverage, whatever the
order in which its parts occur in the document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.llm.text_arrays import run_hashes, text_slices, window_hashes

SEED_WORDS = 5
MIN_COVERAGE = 0.5
BLOCK_CHARS = 50_000_000
#: pairs of equal seeds that are held at once
SEED_PAIRS = 1 << 20


def tile(matches: list[tuple[int, int, int]], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in passage, place in document, length) from maximal
    matches: the longest first, ties by place; no word is in two tiles."""
    queue = [(-n, p, d) for p, d, n in matches]
    heapq.heapify(queue)
    passage, document, tiles = set(), set(), []
    while queue:
        n, p, d = heapq.heappop(queue)
        free = [p + k not in passage and d + k not in document for k in range(-n)]
        if all(free):
            tiles.append((p, d, -n))
            passage.update(range(p, p - n))
            document.update(range(d, d - n))
            continue
        run = 0
        for k, ok in enumerate([*free, False]):
            if ok:
                run += 1
            else:
                if run >= least:
                    heapq.heappush(queue, (-run, p + k - run, d + k - run))
                run = 0
    return tiles


def search_tiles(passage: np.ndarray, document: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """The tiles that :func:`tile` finds, from the words' hashes instead of matches.

    Every tile takes a few passes over the document, whatever number of times the
    two repeat each other's words.
    """
    sides = [(words, np.zeros(len(words), dtype=bool)) for words in (passage, document)]

    def shared(n: int) -> tuple[int, int] | None:
        """First places of the first run of ``n`` free words that both have."""
        (ours, at), (theirs, places) = [_free_windows(words, taken, n) for words, taken in sides]
        if not len(ours) or not len(theirs):
            return None
        known, first = np.unique(ours, return_index=True)
        slot = np.minimum(np.searchsorted(known, theirs), len(known) - 1)
        equal = known[slot] == theirs
        if not equal.any():
            return None
        start = first[slot[equal]].min()
        return int(at[start]), int(places[np.argmax(theirs == ours[start])])

    tiles, most = [], min(len(passage), len(document))
    while most >= least:
        n, found = most, shared(most)
        if not found:
            n, found, above = least, shared(least), most
            if not found:
                break
            while above - n > 1:
                middle = (n + above) // 2
                if longer := shared(middle):
                    n, found = middle, longer
                else:
                    above = middle
        for (_, taken), start in zip(sides, found):
            taken[start:start + n] = True
        tiles.append((*found, n))
        most = n
    return tiles


def _free_windows(words: np.ndarray, taken: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs of ``n`` words of which none is taken."""
    used = np.concatenate([[0], np.cumsum(taken)])
    at = np.flatnonzero(used[n:] == used[:max(len(used) - n, 0)])
    return run_hashes(words, n)[at], at


class _Passages:
    """Seeds of a block of passages, sorted by hash. Passages of fewer than
    ``words`` words have no seed; ``short`` has those of each length, whole."""

    def __init__(self, texts: list[str], words: int):
        self.short: dict[int, dict[int, int]] = {}
        hashes, items, places, self.sizes, texts_words = [], [], [], [], []
        for part in text_slices(pa.array(texts, pa.string()), fold_case=True):
            seeds, bounds = window_hashes(part.hashes(), part.words, words)
            counts = np.diff(bounds)
            lengths = np.diff(part.words)
            for n in range(1, words):
                whole, ends = window_hashes(part.hashes(), part.words, n)
                for row in np.flatnonzero(lengths == n).tolist():
                    self.short.setdefault(n, {})[int(whole[ends[row]])] = row + part.first_row
            hashes.append(seeds)
            items.append(np.repeat(np.arange(len(part)) + part.first_row, counts))
            places.append(np.arange(len(seeds)) - np.repeat(bounds[:-1], counts))
            self.sizes += np.diff(part.words).tolist()
            texts_words.append(part.hashes())
        self.words = np.concatenate([np.zeros(0, np.uint64), *texts_words])
        self.ends = np.cumsum(self.sizes, dtype=np.int64)
        seeds = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.items = np.concatenate([np.zeros(0, np.int64), *items])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[(self.seeds >> np.uint64(44)).astype(np.int64)] = True

    def find(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the given seeds that this block has, and where it has each: from, to."""
        at = np.flatnonzero(self.seen[(seeds >> np.uint64(44)).astype(np.int64)])
        low, high = np.searchsorted(self.seeds, seeds[at], "left"), np.searchsorted(self.seeds, seeds[at], "right")
        found = high > low
        return at[found], low[found], high[found]

    def text(self, item: int) -> np.ndarray:
        """Hashes of a passage's words."""
        return self.words[self.ends[item] - self.sizes[item]:self.ends[item]]


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` to its ``high``, which is left out."""
    n = high - low
    return np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _coverage(part, block: _Passages, words: int) -> Iterator[tuple[int, int, int, int]]:
    """(row, passage, covered words, longest tile) for rows that share a seed,
    or hold a short passage whole."""
    for n, passages in block.short.items():
        whole, ends = window_hashes(part.hashes(), part.words, n)
        at = np.flatnonzero(np.isin(whole, np.fromiter(passages, np.uint64, len(passages))))
        for row, item in sorted({(int(r), passages[int(h)]) for r, h in zip(np.searchsorted(ends, at, "right") - 1, whole[at])}):
            yield row, item, n, n
    seeds, bounds = window_hashes(part.hashes(), part.words, words)
    row_of = np.repeat(np.arange(len(part)), np.diff(bounds))
    at, low, high = block.find(seeds)
    if not len(at):
        return
    pairs = np.bincount(row_of[at], high - low, minlength=len(part)).astype(np.int64)
    # rows that repeat a passage's words too often to hold all pairs are searched passage by passage
    many = pairs > SEED_PAIRS
    for row in np.flatnonzero(many).tolist():
        mine = row_of[at] == row
        spans = np.unique(np.stack([low[mine], high[mine]]), axis=1)
        text = part.hashes()[part.words[row]:part.words[row + 1]]
        for item in np.unique(block.items[_ranges(*spans)]).tolist():
            sizes = [n for _, _, n in search_tiles(block.text(item), text, words)]
            yield row, item, sum(sizes), max(sizes)
    pairs[many] = 0
    group = np.where(many, -1, np.cumsum(pairs) // SEED_PAIRS)[row_of[at]]
    for number in np.unique(group[group >= 0]):
        mine = group == number
        yield from _joined(block, words, row_of, bounds, at[mine], low[mine], high[mine])


def _joined(block: _Passages, words: int, row_of: np.ndarray, bounds: np.ndarray,
            at: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Like :func:`_coverage`, from the places of all seeds that some rows share with the block."""
    at, index = np.repeat(at, high - low), _ranges(low, high)
    row = row_of[at]
    place = at - bounds[row]
    item, start = block.items[index], block.places[index]
    order = np.lexsort((start, place - start, item, row))
    row, place, item, start = row[order], place[order], item[order], start[order]
    joined = ((np.diff(row) == 0) & (np.diff(item) == 0) & (np.diff(place) == 1) & (np.diff(start) == 1))
    first = np.flatnonzero(np.append(True, ~joined))
    length = np.diff(np.append(first, len(row))) + words - 1
    group = np.flatnonzero(np.append(True, (np.diff(row[first]) != 0) | (np.diff(item[first]) != 0)))
    for a, b in zip(group, np.append(group[1:], len(first))):
        found = first[a:b]
        tiles = tile(list(zip(start[found].tolist(), place[found].tolist(), length[a:b].tolist())), words)
        sizes = [n for _, _, n in tiles]
        yield int(row[found[0]]), int(item[found[0]]), sum(sizes), max(sizes)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", words: int = SEED_WORDS, min_coverage: float = MIN_COVERAGE,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(id_col, item_col, item_words, covered_words, longest_tile, coverage)
    for every document that holds at least ``min_coverage`` of a passage.

    Letter case A-Z is ignored. The passages go to the executors in blocks of
    about ``block_chars`` characters, one pass over the documents each, so a
    large benchmark takes more passes, not more memory; a text that many items
    share is searched once. Passages of fewer than ``words`` words must occur whole;
    null texts and those without a word match nothing. Repeated documents
    and passages each give their own rows. Other columns play no part.
    """
    items = benchmark.select(F.col(item_col).alias("_item"), F.col("text").alias("_text")).where("_text is not null")
    named = items.select("_item", F.sha2("_text", 256).alias("_print"))
    items = items.select("_text").distinct()
    size = items.agg(F.sum(F.length("_text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    source = docs.select(id_col, F.col(text_col).alias("_text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, _print string, item_words long, covered_words long, longest_tile long, coverage double"
    out = None
    for number in range(blocks):
        rows = (items.where(F.pmod(F.xxhash64("_text"), F.lit(blocks)) == number)
                .select(F.sha2("_text", 256).alias("_print"), "_text").toArrow())
        shared = docs.sparkSession.sparkContext.broadcast((rows["_print"].combine_chunks(), rows["_text"].to_pylist()))

        def search(batches, shared=shared):
            names, texts = shared.value
            block = _Passages(texts, words)
            for batch in batches:
                found = [(part.first_row + r, i, covered, longest) for part in text_slices(batch.column(1), fold_case=True)
                         for r, i, covered, longest in _coverage(part, block, words)
                         if covered >= min_coverage * block.sizes[i]]
                row, item, covered, longest = np.array(found, dtype=np.int64).reshape(-1, 4).T
                sizes = np.array(block.sizes, dtype=np.int64)[item]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), names.take(pa.array(item)), pa.array(sizes),
                     pa.array(covered), pa.array(longest), pa.array(covered / np.maximum(sizes, 1))],
                    [id_col, "_print", "item_words", "covered_words", "longest_tile", "coverage"])

        part = source.mapInArrow(search, schema)
        out = part if out is None else out.unionByName(part)
    return out.join(named, "_print").select(id_col, F.col("_item").alias(item_col), "item_words", "covered_words", "longest_tile", "coverage")
