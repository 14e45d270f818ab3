"""Packing of tokenized documents into training sequences of fixed length.

Each task streams its documents and keeps ``OPEN_WINDOWS`` partly filled
windows. The end of a document goes into the window that it fills best. When
none has room, the fullest window is topped up with the head of the piece and
leaves; the rest of the piece opens a new one. The few windows that are still
open at the end of every task are merged in groups afterwards.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.llm.text_arrays import TextSlice, text_slices
from ragweave.session import run_dir

WINDOW = 1024
OPEN_WINDOWS = 16
MERGED_TASKS = 64
END_ID = 0
_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# white space outside ASCII, as UTF-8; it can join with spaces beside it
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


#: how byte-level vocabularies cut text before merging bytes
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer's JSON file. In these vocabularies a
    token's id is also its rank among the merges. Names of special tokens in a
    text stand for those tokens, as in the tokenizer itself."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    # bytes that do not print are written as the characters from 256 on
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printing)))}
    ranks = {bytes(names[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class TextTokens:
    """Token ids of whole texts, looked up word by word.

    Byte-level BPE never merges across the start of a run of spaces, so a text's ids are those
    of its words, each taken with the spaces before it. Words seen before are
    looked up in tables of bounded size; others are tokenized together.
    """

    def __init__(self, path: str, bits: int = 20):
        self.encoding = byte_level_encoding(path)
        names = [re.escape(name.encode()) for name in self.encoding.special_tokens_set]
        #: texts with these are tokenized whole
        self.whole = re.compile(b"|".join([_WIDE_SPACE.pattern, *names]))
        self.bytes_of = np.zeros(self.encoding.n_vocab, dtype=np.int64)
        for token in self.encoding.token_byte_values():
            self.bytes_of[self.encoding.encode_single_token(token)] = len(token)
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.keys[:] = 0
        self.numbers = np.zeros(len(self.keys), dtype=np.int64)
        self.ids, self.n_ids = np.zeros(1 << 16, dtype=np.uint32), 0
        self.first, self.size, self.n_words = np.zeros(1 << 16, dtype=np.int64), np.zeros(1 << 16, dtype=np.int64), 0

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Store new words; returns their numbers. Words with a space in front
        are tokenized as one text and told apart by their bytes."""
        joined = [i for i, w in enumerate(words) if w[0] in b" \t\n\v\f\r" and not w.isspace()]
        ends = np.cumsum([len(words[i]) for i in joined], dtype=np.int64)
        ids = self._encode(b"".join(words[i] for i in joined).decode("utf-8", "replace"))
        cuts = np.searchsorted(np.cumsum(self.bytes_of[ids]), ends, "left") + 1
        found = {i: ids[a:b] for i, a, b in zip(joined, [0, *cuts[:-1].tolist()], cuts.tolist())}
        found = [found[i] if i in found else self._encode(w.decode("utf-8", "replace")) for i, w in enumerate(words)]
        sizes = np.array([len(x) for x in found], dtype=np.int64)
        flat = np.concatenate(found)
        for name, need in (("ids", self.n_ids + len(flat)), ("first", self.n_words + len(sizes)), ("size", self.n_words + len(sizes))):
            old = getattr(self, name)
            if need > len(old):
                setattr(self, name, np.concatenate([old, np.zeros(max(need, 2 * len(old)) - len(old), old.dtype)]))
        self.ids[self.n_ids:self.n_ids + len(flat)] = flat
        numbers = np.arange(self.n_words, self.n_words + len(sizes))
        self.first[numbers] = self.n_ids + np.cumsum(sizes) - sizes
        self.size[numbers] = sizes
        self.n_ids += len(flat)
        self.n_words += len(sizes)
        return numbers

    def __call__(self, part: TextSlice) -> list[np.ndarray]:
        if self.n_words > len(self.keys):
            self._forget()
        raw = part.data.tobytes()
        begin = part.start.copy()
        begin[1:] = part.end[:-1]
        filled = np.diff(part.words) > 0
        begin[part.words[:-1][filled]] = part.rows[:-1][filled]
        last = np.where(filled, part.end[np.maximum(part.words[1:] - 1, 0)] if len(part.end) else 0, part.rows[:-1])
        tails = np.flatnonzero(last < part.rows[1:])
        starts, ends = np.concatenate([begin, last[tails]]), np.concatenate([part.end, part.rows[1:][tails]])
        hashes = part.hashes(starts, ends)
        slots = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        numbers, missing = self.numbers[slots], np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            learnt = self._learn([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            numbers[missing] = learnt[back]
            self.numbers[slots[at]], self.keys[slots[at]] = learnt, new
        order = np.insert(np.arange(len(begin)), part.words[1:][tails], np.arange(len(begin), len(starts)))
        numbers = numbers[order]
        sizes = self.size[numbers]
        ends_at = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.first[numbers] - ends_at[:-1], sizes) + np.arange(ends_at[-1])]
        units = part.words.copy()
        units[1:] += np.searchsorted(tails, np.arange(len(part)), "right")
        bounds = ends_at[units]
        out = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        for row in {int(np.searchsorted(part.rows, m.start(), "right")) - 1 for m in self.whole.finditer(raw)}:
            text = raw[part.rows[row]:part.rows[row + 1]].decode("utf-8", "replace")
            out[row] = self.encoding.encode_to_numpy(text, allowed_special="all")
        return out


@lru_cache(maxsize=1)
def _tokens(path: str) -> TextTokens:
    """One table of known words for all tasks of a Python worker."""
    return TextTokens(path)


class Packer:
    """Fills windows of ``size`` ids, a fixed number of them at a time."""

    def __init__(self, size: int, windows: int, first_sequence: int):
        self.size, self.next = size, first_sequence
        self.open = [[0, []] for _ in range(windows)]
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        at = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids), total, self.next, at, ids.tobytes()))
            at += len(ids)
        self.next += 1

    def add(self, doc: int | None, ids: np.ndarray, start: int = 0, total: int | None = None) -> None:
        total = len(ids) if total is None else total
        at = 0
        while len(ids) - at >= self.size:
            self._emit([(doc, start + at, ids[at:at + self.size], total)])
            at += self.size
        rest = ids[at:]
        if not len(rest):
            return
        fitting = [w for w in self.open if w[0] + len(rest) <= self.size]
        window = max(fitting or self.open, key=lambda w: w[0])
        room = self.size - window[0]
        window[1].append((doc, start + at, rest[:room], total))
        window[0] += min(room, len(rest))
        if window[0] == self.size:
            self._emit(window[1])
            window[:] = [0, []]
            if len(rest) > room:
                window[:] = [len(rest) - room, [(doc, start + at + room, rest[room:], total)]]

    def close(self) -> None:
        for _, pieces in self.open:
            if pieces:
                self._emit(pieces)
        self.open = []

    def batch(self, is_open: bool, task: int) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [()] * 7
        self.done = []
        n = len(columns[0])
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array([is_open] * n, pa.bool_()), pa.array([task] * n, pa.int32())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "open", "task"])


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = WINDOW, windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, doc_tokens,
    sequence_id, offset and ids (little-endian unsigned 32-bit).

    A document's ids end with ``END_ID``; a null or empty text has only that
    one. Every sequence is full but for at most one per ``MERGED_TASKS``
    tasks. The packed table is written to the session's shared folder first,
    so no text is tokenized twice. Repeated rows are packed as often as they
    occur. The tokenizer file must be readable on every executor.
    """
    def pack(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        tokens, packer = _tokens(tokenizer_path), Packer(size, windows, task << 32)
        end = np.array([END_ID], dtype=np.uint32)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                names = batch.column(0).slice(part.first_row, len(part)).to_pylist()
                for doc, ids in zip(names, tokens(part)):
                    packer.add(doc, np.concatenate([ids, end]))
                yield packer.batch(False, task)
        packer.close()
        yield packer.batch(True, task)

    def merge(key, table):
        packer = Packer(size, 1, (1 << 62) + (key[0].as_py() << 32))
        for row in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            packer.add(row["doc_id"], np.frombuffer(row["ids"], dtype=np.uint32), row["start"], row["doc_tokens"])
        packer.close()
        return pa.Table.from_batches([packer.batch(False, 0)]).drop_columns(["open", "task"])

    path = run_dir(docs.sparkSession, "packed")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .mapInArrow(pack, f"{_SCHEMA}, open boolean, task int").write.partitionBy("open").parquet(path))
    packed = docs.sparkSession.read.schema(f"{_SCHEMA}, task int, open boolean").parquet(path)
    merged = (packed.where("open").groupBy(F.floor(F.col("task") / MERGED_TASKS).alias("tasks"))
              .applyInArrow(merge, _SCHEMA))
    return packed.where("not open").drop("open", "task").unionByName(merged)
