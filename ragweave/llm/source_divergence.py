"""How the sources of a language differ in the words they use.

A ``CountVectorizer`` keeps, for every language, each term that enough of its
documents hold; terms carry a tag of their language, so one pass serves them
all. Tasks turn documents into exact sparse vectors over that vocabulary and sum these
up per source. Pairs of sources are then evaluated in blocks of terms, where only terms
that a source uses are visited; those that neither uses all add the same amount.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragweave.session import stored

MIN_DOCS = 10
TOP_TERMS = 10
SCALE_STEPS = 3
#: terms that one task evaluates for all sources of a language
BLOCK_TERMS = 2048
#: terms of documents, and entries of their sums, that a task holds
HELD_TERMS = 1_500_000
SLICE_BYTES = 1 << 19
#: languages that one pass tells apart, each by a byte that separates terms
LANGS_PER_PASS = 64
#: letters in lower case and bytes of other alphabets; 0 for what separates terms
_FOLDED = np.array([ord(chr(i).lower()) if i < 128 and chr(i).isalpha() else i * (i > 127) for i in range(256)], dtype=np.uint8)


def probability(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * terms)), by long division
    in base 1000, so that no step leaves 64 bits."""
    rest, of = count + 2, np.maximum(total + 2 * terms, 1)
    value = np.zeros(np.broadcast(rest, of).shape, dtype=np.int64)
    for _ in range(SCALE_STEPS):
        rest = rest * 1000
        value = value * 1000 + rest // of
        rest = rest % of
    return 1 + value


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _tagged_terms(column: pa.Array, tags: np.ndarray) -> pa.ListArray:
    """The terms of every text in lower case, each behind its row's tag, a byte
    that no term holds. Texts start with a separator; tags take the places of those."""
    rows = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = _FOLDED[np.frombuffer(column.buffers()[2], np.uint8)[rows[0]:rows[-1]]]
    inside = data > 0
    before = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside & np.append(~inside[1:], True)) + 1
    words = np.searchsorted(before, rows - rows[0]).astype(np.int32)
    data[before] = np.repeat(tags, np.diff(words))
    inside[before] = True
    offsets = np.zeros(len(before) + 1, dtype=np.int32)
    np.cumsum(ends - before, out=offsets[1:])
    terms = pa.StringArray.from_buffers(len(before), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return pa.ListArray.from_arrays(pa.array(words), terms)


def _slices(batch: pa.RecordBatch, langs: pa.Array) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Rows (lang, source, text) of bounded size, and the terms of their texts."""
    ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(batch):
        size = int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SLICE_BYTES, "right")) - row
        part = batch.slice(row, max(size, 1))
        tags = pc.index_in(part.column(0), langs).to_numpy(zero_copy_only=False) + 1
        yield part, _tagged_terms(part.column(2), tags)
        row += len(part)


def _vocabulary(docs: DataFrame, langs: list[str], min_docs: int) -> list[str]:
    """Every tagged term in at least ``min_docs`` documents, in order."""
    def split(batches):
        for batch in batches:
            for _, terms in _slices(batch, pa.array(langs, pa.string())):
                yield pa.RecordBatch.from_arrays([terms], ["terms"])

    # a vocabulary may not be empty, so the empty term is always in it
    padding = docs.sparkSession.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", minDF=float(min_docs), vocabSize=2**31 - 1).fit(
        docs.mapInArrow(split, "terms array<string>").unionByName(padding))
    return sorted(filter(None, model.vocabulary))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first)


def _document_vectors(terms: list[pa.ListArray], vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, place in the vocabulary, count) of the vectors' entries."""
    coded = pa.chunked_array([t.values for t in terms]).combine_chunks().dictionary_encode()
    place = pc.index_in(coded.dictionary, vocabulary).fill_null(-1).to_numpy().astype(np.int64)[coded.indices.to_numpy()]
    lengths = np.concatenate([t.value_lengths().to_numpy() for t in terms])
    keys = np.sort((np.repeat(np.arange(len(lengths)), lengths) << 32 | place)[place >= 0])
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(first, append=len(keys))


def _group_sums(docs: DataFrame, langs: list[str], vocabulary: list[str], blocks: np.ndarray) -> DataFrame:
    """(lang, source, block, total, terms, n): the sums of all document vectors
    of each source, cut into ``blocks``, one number for each term. ``total`` is
    the sum of ``n``. Every source has a row; a task that holds too many sums
    passes them on and gives several rows."""
    width = len(blocks) + 1

    def rows(names, keys, n):
        group, term = np.divmod(keys, width)
        term -= 1
        block = np.where(term < 0, 0, blocks[term] if len(blocks) else 0)
        order = np.lexsort((block, group))
        group, block, term, n = group[order], block[order], term[order], n[order]
        first = np.flatnonzero(np.diff(group, prepend=-1) | np.diff(block, prepend=-1))
        bounds = pa.array(np.append(first, len(term)), pa.int32())
        langs, sources = (pa.array(names_of, pa.string()).take(pa.array(group[first])) for names_of in zip(*names))
        return pa.RecordBatch.from_arrays(
            [langs, sources, pa.array(block[first], pa.int32()), pa.array(np.add.reduceat(n, first)),
             pa.ListArray.from_arrays(bounds, pa.array(term)), pa.ListArray.from_arrays(bounds, pa.array(n))],
            ["lang", "source", "block", "total", "terms", "n"])

    def total(batches):
        known, order = pa.array(langs, pa.string()), pa.array(vocabulary, pa.string())
        numbers, groups, terms, size = {}, [], [], 0
        keys = counts = np.zeros(0, dtype=np.int64)

        def vectors_added():
            group = np.array(groups, dtype=np.int64) * width
            document, place, n = _document_vectors(terms, order)
            # key 0 of a group stands for the group itself and counts nothing
            return _summed(np.concatenate([keys, group, group[document] + place + 1]), np.concatenate([counts, np.zeros(len(group), np.int64), n]))

        for batch in batches:
            for part, found in _slices(batch, known):
                groups += [numbers.setdefault(g, len(numbers)) for g in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
                terms.append(found)
                size += len(found.values)
                if size > HELD_TERMS:
                    keys, counts = vectors_added()
                    groups, terms, size = [], [], 0
                    if len(keys) > HELD_TERMS:
                        yield rows(numbers, keys, counts)
                        numbers, keys, counts = {}, keys[:0], counts[:0]
        if terms:
            keys, counts = vectors_added()
        if numbers:
            yield rows(numbers, keys, counts)

    return docs.mapInArrow(total, "lang string, source string, block int, total long, terms array<long>, n array<long>")


def _evaluate(kept: dict[str, int], top: int):
    """Partial sums of all pairs of sources over a block of terms, and each
    source's best terms in it."""
    def evaluate(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang = key[0].as_py()
        totals, column, counts = {}, {}, {}
        for batch in batches:
            for source, total, terms, n in zip(*(batch.column(c) for c in ("source", "total", "terms", "n"))):
                source = source.as_py()
                if not terms.is_valid:
                    totals[source] = total.as_py()
                    continue
                terms, n = terms.values.to_numpy(), n.values.to_numpy()
                at = np.array([column.setdefault(t, len(column)) for t in terms[terms >= 0].tolist()], dtype=np.int64)
                own = counts.get(source, np.zeros(0, np.int64))
                own = np.pad(own, (0, len(column) - len(own)))
                own[at] += n[terms >= 0]
                counts[source] = own
        yield _compare(lang, kept[lang], totals, np.array(list(column), dtype=np.int64), counts, top)

    return evaluate


def _compare(lang: str, kept: int, totals: dict[str, int], terms: np.ndarray, counts_of: dict[str, np.ndarray], top: int) -> pa.RecordBatch:
    sources = sorted(totals)
    n, counts = len(sources), np.zeros((len(sources), len(terms)), dtype=np.int64)
    for i, source in enumerate(sources):
        own = counts_of.get(source, ())
        counts[i, :len(own)] = own
    total, used = np.array([totals[s] for s in sources], dtype=np.int64), counts > 0
    p = probability(counts, total[:, None], kept)
    unused = probability(np.zeros(n, np.int64), total, kept)
    own, both, shared = (np.zeros((n, n), dtype=np.int64) for _ in range(3))
    for a in range(n):
        mine = used[a]
        each = difference(p[:, mine], p[a, mine])
        own[a], both[a], shared[a] = each.sum(axis=1), (each * used[:, mine]).sum(axis=1), used[:, mine].sum(axis=1)
    sizes = used.sum(axis=1)
    neither = len(terms) - sizes[:, None] - sizes + shared
    value = own + own.T - both + neither * difference(unused[:, None], unused)
    a, b = np.nonzero(~np.eye(n, dtype=bool))
    found = [(a, b, np.full(len(a), -1), value[a, b])]
    q = probability(counts.sum(axis=0), total.sum(), kept)
    for i in range(n):
        over = np.flatnonzero(used[i] & (p[i] > q))
        best = difference(p[i, over], q[over])
        order = np.lexsort((terms[over], -best))[:top]
        found.append((np.full(len(order), i), np.full(len(order), -1), terms[over][order], best[order]))
    a, b, term, value = (np.concatenate(c) for c in zip(*found))
    names = pa.array(sources, pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b, mask=b < 0)), pa.array(term), pa.array(value)],
        ["lang", "source", "other", "term", "value"])


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; a
    language keeps those in at least ``min_docs`` of its documents. Part
    ``pair`` has one row per other source of the language: ``value`` sums up
    (p - q)**2 / (p + q), rounded down, over all kept terms, p and q being the
    smoothed shares of a term in both sources in billionths. Part ``term`` has the
    ``top_terms`` terms that a source uses more than its language does. Ranks
    go by value, then item. Integers only, so results do not depend on order.

    Null texts, languages and sources count as empty; a source without kept
    terms still has its pairs, and repeated rows count as often as they occur.
    Empty tables give no rows. The vocabulary passes through Spark's driver; a
    task holds the counts of ``BLOCK_TERMS`` terms for all sources of one language.
    """
    spark = docs.sparkSession
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    langs = sorted(r["lang"] for r in named.select("lang").distinct().collect())
    found = [_divergence(named, langs[i:i + LANGS_PER_PASS], min_docs, top_terms) for i in range(0, len(langs), LANGS_PER_PASS)]
    empty = spark.createDataFrame([], "lang string, source string, part string, item string, value long, rank int")
    return reduce(DataFrame.unionByName, found) if found else empty


def _divergence(docs: DataFrame, langs: list[str], min_docs: int, top_terms: int) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.where(F.col("lang").isin(langs)).select("lang", "source", F.concat(F.lit(" "), "text").alias("text"))
    vocabulary = _vocabulary(docs, langs, min_docs)
    number = np.array([ord(term[0]) - 1 for term in vocabulary], dtype=np.int64)
    kept = np.bincount(number, minlength=len(langs))
    blocks = kept // BLOCK_TERMS + 1
    names = spark.createDataFrame(pa.table({"term": pa.array(range(len(vocabulary)), pa.int64()),
                                            "name": pa.array([term[1:] for term in vocabulary], pa.string())}))

    sums = stored(_group_sums(docs, langs, vocabulary, np.arange(len(vocabulary)) % blocks[number]), "source_divergence")
    per_lang = F.broadcast(spark.createDataFrame(list(zip(langs, blocks.tolist())), "lang string, blocks int"))
    totals = (sums.groupBy("lang", "source").agg(F.sum("total").alias("total")).join(per_lang, "lang")
              .select("lang", "source", "total", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    found = stored(sums.unionByName(totals, allowMissingColumns=True).groupBy("lang", "block").applyInArrow(
        _evaluate(dict(zip(langs, kept.tolist())), top_terms), "lang string, source string, other string, term long, value long"),
        "source_divergence")

    group = Window.partitionBy("lang", "source")
    pairs = (found.where("term < 0").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                     F.row_number().over(group.orderBy(F.desc("value"), "item")).alias("rank")))
    terms = (found.where("term >= 0").withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "term")))
             .where(F.col("rank") <= top_terms).join(names, "term")
             .select("lang", "source", F.lit("term").alias("part"), F.col("name").alias("item"), "value", "rank"))
    return pairs.unionByName(terms)
