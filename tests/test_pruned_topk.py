"""Exact top-k by set cosine where blocks of documents are ruled out."""

import random
from math import sqrt

import pytest

from ragweave.operators import retrieval
from ragweave.operators.retrieval import set_topk


def plain_topk(queries, docs, k):
    out = set()
    for q, a in queries:
        scored = []
        for key, b in docs:
            both = len(set(a or ()) & set(b or ()))
            scored.append((-round(both / sqrt(len(a) * len(b)), 6) if both else 0.0, key))
        out |= {(q, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)}
    return out


def documents(seed, n, rare):
    """Common words in all documents; every tenth shares rare words with its neighbours."""
    rng = random.Random(seed)
    common = [f"c{i}" for i in range(30)]
    return [(f"d{i:04}", rng.sample(common, rng.randrange(2, 20)) + ([f"r{i // 10}-{j}" for j in range(8) if rng.random() < 0.8] if rare else []))
            for i in range(n)]


@pytest.mark.parametrize("rare", [True, False])
def test_pruning_keeps_results_exact(spark, monkeypatch, rare):
    docs = documents(1, 400, rare) + [("none", None), ("empty", []), ("e2", [])]
    queries = [(i, d[1][: 3 + i % 15]) for i, d in enumerate(docs[::9]) if d[1]] + [(900, []), (901, None), (902, ["unknown"]), (903, ["c1"])]
    pruned = set_topk(spark.createDataFrame(queries, "qid long, features array<string>"),
                      spark.createDataFrame(docs, "key string, features array<string>").repartition(3), 4, block_docs=20, block_queries=15)
    assert {(r["qid"], r["rank"], r["key"], r["score"]) for r in pruned.collect()} == plain_topk(queries, docs, 4)


def test_most_blocks_are_skipped_where_words_are_rare(spark, monkeypatch):
    # passages of some 70 words, questions of ten; topics have words of their own
    rng = random.Random(2)
    topics = [[f"t{i}-{j}" for j in range(60)] for i in range(200)]
    docs = [(f"d{i:04}", rng.sample([f"c{j}" for j in range(50)], 30) + rng.sample(topics[i % 200], 40)) for i in range(2000)]
    queries = [(i, rng.sample([f"c{j}" for j in range(50)], 3) + rng.sample(topics[2 * i], 7)) for i in range(100)]
    pairs, score = [], retrieval._score_pairs

    def counted(asked, *others):
        pairs.append(asked.count())
        return score(asked, *others)

    monkeypatch.setattr(retrieval, "_score_pairs", counted)
    found = set_topk(spark.createDataFrame(queries, "qid long, features array<string>"),
                     spark.createDataFrame(docs, "key string, features array<string>"), 3, block_docs=20)
    assert {(r["qid"], r["rank"], r["key"], r["score"]) for r in found.collect()} == plain_topk(queries, docs, 3)
    assert sum(pairs) < 0.2 * len(queries) * 100


def test_tasks_get_a_small_part_of_the_sets(spark, monkeypatch):
    # the sets of 3,000 documents take 24 bytes and more per word as rows
    rng = random.Random(3)
    words = [f"c{i}" for i in range(300)]
    docs = [(f"d{i:04}", rng.sample(words, 70)) for i in range(3000)]
    queries = [(i, rng.sample(words, 6)) for i in range(50)]
    sent, score = [], retrieval._score_pairs

    def measured(asked, index, *others):
        sizes = [f"length({name})" for name, kind in index.dtypes if kind == "binary"]
        sent.append(index.selectExpr(f"sum({' + '.join(sizes)}) as n").first()["n"])
        return score(asked, index, *others)

    monkeypatch.setattr(retrieval, "_score_pairs", measured)
    found = set_topk(spark.createDataFrame(queries, "qid long, features array<string>"),
                     spark.createDataFrame(docs, "key string, features array<string>"), 5)
    assert {(r["qid"], r["rank"], r["key"], r["score"]) for r in found.collect()} == plain_topk(queries, docs, 5)
    assert sum(sent) < 3000 * 70 * 2


def test_documents_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(documents(4, 200, True), "key string, features array<string>")
    queries = spark.createDataFrame([(1, ["c1", "c2"])], "qid long, features array<string>")
    assert set_topk(queries, docs.mapInArrow(watched, docs.schema), 4).count() == 4
    assert seen.value == 200


def test_only_found_documents_are_joined(spark, monkeypatch):
    joined, find = [], retrieval._found_documents

    def counted(*args):
        joined.append(find(*args).count())
        return find(*args)

    monkeypatch.setattr(retrieval, "_found_documents", counted)
    docs = documents(5, 300, True)
    queries = [(1, docs[7][1]), (2, docs[200][1])]
    found = set_topk(spark.createDataFrame(queries, "qid long, features array<string>"),
                     spark.createDataFrame(docs, "key string, features array<string>").repartition(3), 4, block_docs=50)
    assert {(r["qid"], r["rank"], r["key"], r["score"]) for r in found.collect()} == plain_topk(queries, docs, 4)
    assert joined == [len({key for _, _, key, _ in plain_topk(queries, docs, 4)})]
