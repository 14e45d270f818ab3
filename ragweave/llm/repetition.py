"""Repetition inside documents, from suffix arrays over their words.

All suffixes of a text are sorted by repeated doubling. The common prefix of
neighbours in that order gives, for every word, the longest stretch from there
on that occurs elsewhere in the text. These stretches are the maximal repeats;
the union of their spans is the repeated part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.llm.text_arrays import TextSlice, mix, text_slices

MIN_REPEAT = 8
MAX_COVERED = 0.3
MAX_LONGEST = 400
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def longest_repeats(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run of words starting there
    that occurs at another place of the same row."""
    n = len(words)
    if not n:
        return np.zeros(0, dtype=np.int64)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    own = mix(words + (row + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    new = np.append(True, own[order][1:] != own[order][:-1])
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    rank[n] = -1
    levels, step = [rank], 1
    while True:
        size = np.bincount(rank[:-1], minlength=n)
        tied = np.flatnonzero(size[rank[:-1]] > 1)
        if not len(tied):
            break
        first, second = rank[tied], rank[np.minimum(tied + step, n)]
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        group = np.append(True, first[1:] != first[:-1])
        part = group | np.append(True, second[1:] != second[:-1])
        places = np.arange(len(tied))
        start = np.maximum.accumulate(np.where(group, places, 0))
        same = np.maximum.accumulate(np.where(part, places, 0))
        rank = rank.copy()
        rank[tied[order]] = first + same - start
        levels.append(rank)
        step *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank[:-1]] = np.arange(n)
    pair = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b = suffixes[pair].copy(), suffixes[pair + 1].copy()
    common = np.zeros(len(pair), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(a, n)] == levels[level][np.minimum(b, n)]
        same &= (a < n) & (b < n)
        move = same * (1 << level)
        a, b, common = a + move, b + move, common + move
    longest = np.zeros(n, dtype=np.int64)
    np.maximum.at(longest, suffixes[pair], common)
    np.maximum.at(longest, suffixes[pair + 1], common)
    return longest


def repeated_words(longest: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """Words per row that lie in a repeat of at least ``least`` words."""
    change = np.zeros(len(longest) + 1, dtype=np.int64)
    at = np.flatnonzero(longest >= least)
    change[at] += 1
    np.subtract.at(change, at + longest[at], 1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return inside[bounds[1:]] - inside[bounds[:-1]]


def _line_repeats(part: TextSlice) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same row."""
    breaks = np.flatnonzero(part.data == 10)
    ends = np.sort(np.concatenate([breaks, part.rows[1:]]), kind="stable")
    starts = np.sort(np.concatenate([part.rows[:-1], breaks + 1]), kind="stable")
    row = np.searchsorted(part.rows[1:], ends, "left")
    filled = np.searchsorted(part.start, ends) > np.searchsorted(part.start, starts)
    starts, ends, row = starts[filled], ends[filled], row[filled]
    key = mix(part.hashes(starts, ends) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.zeros(len(key), dtype=bool)
    first[np.unique(key, return_index=True)[1]] = True
    return np.bincount(row[~first], minlength=len(part))


def _row_sums(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[rows[1:]] - sums[rows[:-1]]


def measure_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least: int = MIN_REPEAT) -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words (words in repeats of at least ``least`` words) and
    longest_repeat. Null and blank texts have zeros. Repeated rows are
    measured one by one."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]

    def measure(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                longest = longest_repeats(part.hashes(), part.words)
                top = np.zeros(len(part), dtype=np.int64)
                filled = np.flatnonzero(np.diff(part.words))
                if len(filled):
                    top[filled] = np.maximum.reduceat(longest, part.words[:-1][filled])
                space = (part.data == 32) | ((part.data >= 9) & (part.data <= 13))
                values = [np.diff(part.words), _row_sums(~space & ((part.data & 0xC0) != 0x80), part.rows),
                          _row_sums(_SYMBOL[part.data], part.rows), _line_repeats(part),
                          repeated_words(longest, part.words, least), top]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first_row, len(part)), *(pa.array(v.astype(np.int64)) for v in values)],
                    [id_col, *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(measure, f"`{id_col}` {kind}, " + ", ".join(f"{n} long" for n in names))


def repetition_verdict(measured: DataFrame, max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> DataFrame:
    """Add ``repetitive``: more than ``max_covered`` of the words lie in
    repeats, or one repeat is longer than ``max_longest`` words."""
    return measured.withColumn("repetitive", (F.col("n_repeat_words") > max_covered * F.col("n_words"))
                               | (F.col("longest_repeat") > max_longest))
