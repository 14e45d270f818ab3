"""Every stage of the corpus pipeline, on made-up documents with null and
repeated ids, odd texts and columns named like the stages' own."""

import os
import random

import pytest

import corpus_pipeline
from ragweave.session import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _score string, print string"
INSULT = "grumblewort"  # made up


def text(seed, n=80, extra=()):
    rng = random.Random(seed)
    out = [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}{rng.randrange(30)}" for _ in range(n)]
    for word in extra:
        out.insert(rng.randrange(len(out)), word)
    return " ".join(out) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = text(999, 40)
    rows = [(i, text(i)) for i in range(200)]
    rows += [(i, text(i, extra=[INSULT] * 2)) for i in range(200, 300)]
    rows += [(i, "| | " + " # ".join(text(i, 6).upper() for _ in range(20))) for i in range(300, 400)]
    rows += [(500, text(1)), (500, text(501)), (None, text(2)), (None, text(502)), (None, f"{text(503)} {passage}"), (504, text(504)), (504, text(504)),
             (505, None), (506, ""), (None, text(507)), (None, text(507))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not 300 <= i < 400), int(200 <= i < 300)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, tables, stage, docs=None):
    docs = read_table(spark, tables, "documents") if docs is None else docs
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    assert out.columns == docs.columns
    return [(r["doc_id"], r["text"]) for r in out.collect()]


def test_toxic_and_poor_documents_go(spark, tables):
    clean = kept(spark, tables, "toxicity")
    assert not [i for i, _ in clean if i and 200 <= i < 300] and len(clean) == 311
    good = kept(spark, tables, "quality")
    assert not [i for i, _ in good if i and 300 <= i < 400] and len(good) >= 307


def test_one_of_each_group_stays(spark, tables):
    rows = kept(spark, tables, "near duplicates")
    ids = [i for i, _ in rows]
    assert ids.count(500) == 1 and ids.count(504) == 1 and (500, text(501)) in rows
    assert {t for i, t in rows if i is None} == {text(502), f"{text(503)} {text(999, 40)}", text(507)}
    assert {505, 506} <= set(ids) and len(rows) == 400 + 1 + 3 + 1 + 2


def test_documents_with_benchmark_passages_go(spark, tables):
    rows = kept(spark, tables, "benchmark passages")
    assert len(rows) == 410 and not [t for _, t in rows if t and text(999, 40) in t]


def test_passages_amid_repeated_words_go(spark, scratch):
    # half of the passage, begun by words that the document repeats before and after it
    start, rest, other = text(1000, 5), text(1001, 5), text(1002, 10)
    spark.createDataFrame([(1, f"{start} {rest} {other}")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    again = " ".join([start] * 1000)
    docs = spark.createDataFrame([(1, f"{again} {rest} {again}"), (2, again)], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_passages(spark, docs, scratch).collect()] == [2]


def test_stages_take_empty_tables(spark, tables):
    docs = read_table(spark, tables, "documents").limit(0)
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        assert kept(spark, tables, stage, docs) == []


def test_whole_pipeline_packs_what_is_left(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer")
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {p["doc_id"] for p in pieces} >= set(range(200)) and not any(p["doc_id"] and 200 <= p["doc_id"] < 400 for p in pieces)
