"""Operators on documents against brute force, on made-up rows: nulls, blank
and long texts, ties, repeated rows, empty tables and clashing columns."""

import itertools
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ragweave.llm import language_model, repetition
from ragweave.llm.decontamination import benchmark_matches, search_tiles, tile
from ragweave.llm.language_model import CLASSES, count_windows, count_words, frequent_words, score_fluency, train_masked_model
from ragweave.llm.near_duplicates import near_duplicates
from ragweave.llm.packing import pack_documents
from ragweave.llm.quality import score_quality, train_quality
from ragweave.llm.text_arrays import text_slices, window_hashes
from ragweave.llm.toxicity import score_toxicity, train_toxicity

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id long, score string, n long, task int, class string"


def words(seed, n, vocabulary=500):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def table(spark, texts, first=0):
    """Rows with columns whose names the operators use inside as well."""
    return spark.createDataFrame([(first + i, t, 7, "x", 1, 2, "y") for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    long = " ".join(words(1, 30_000, 20_000))
    return [None, "", "  \n\t ", "one", "two words", "ß É ñ 漢字", long, long, "a   b", "x" * 5000]


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_words_and_windows_match_plain_code():
    texts = odd_texts()[:6] + [" ".join(words(i, 9, 4)) + "\n" for i in range(50)]
    seen = {}
    for part in text_slices(pa.array(texts), slice_bytes=64):
        hashes, bounds = window_hashes(part.hashes(), part.words, 3)
        for i in range(len(part)):
            w = WORD.findall(texts[part.first_row + i] or "")
            assert [part.string(part.start[k], part.end[k]) for k in range(part.words[i], part.words[i + 1])] == w
            grams = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
            assert len(grams) == bounds[i + 1] - bounds[i]
            for gram, value in zip(grams, hashes[bounds[i]:bounds[i + 1]].tolist()):
                assert seen.setdefault(gram, value) == value
    assert len(set(seen.values())) == len(seen)


def test_near_duplicate_groups_match_all_pairs(spark):
    rng, texts = random.Random(5), odd_texts()
    for group in range(12):
        base = words(group, rng.choice([6, 40, 120]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                parent[i] = parent[j] = min(parent[i], parent[j])
    rows = near_duplicates(table(spark, texts)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), parent[i]) for i, s in enumerate(sets)}
    assert len(rows) == len(texts)
    assert {r["component_id"] for r in rows if r["is_first"]} == set(parent) and sum(r["is_first"] for r in rows) == len(set(parent))
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_rows_without_an_id_keep_their_links(spark):
    base = words(8, 200)
    near, other = " ".join([*base[:-1], "changed"]), " ".join(words(9, 200))
    rows = [(None, " ".join(base)), (2, " ".join(base)), (3, near), (None, other), (None, other), (3, other + " x"), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs)
    assert {r["id"]: r["component_id"] for r in found.collect() if r["id"] in (2, 9)} == {2: 2, 9: 9}
    assert sorted((r["component_id"] or 0, r["n_shingles"] > 0, r["is_first"]) for r in found.collect()) == [
        (0, False, True), (2, True, False), (2, True, False), (2, True, True), (3, True, False), (3, True, False), (3, True, True), (9, False, True)]


def test_tiles_are_longest_first_and_apart():
    assert tile([(0, 10, 6), (4, 30, 8), (20, 0, 5)], 3) == [(4, 30, 8), (20, 0, 5), (0, 10, 4)]


def test_reordered_passages_are_found(spark):
    passage, other = words(70, 40, 9000), words(71, 40, 9000)
    around = words(72, 3000, 9000)
    texts = odd_texts() + [" ".join(around + passage[20:] + around[:9] + passage[:20]), " ".join(around + passage[:12]),
                           " ".join(passage).upper()]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(other)), (3, None), (4, "is short"), (5, " "), (1, " ".join(passage))],
                                  "item_id long, text string")
    texts += ["this Is\nSHORT.", "this is short", " ".join(passage[:25] + ["again"] * 200_000 + passage[25:])]
    for block in (10**9, 100):
        found = benchmark_matches(table(spark, texts), items, block_chars=block).collect()
        assert {(r["doc_id"], r["item_id"], r["covered_words"]) for r in found} == {(10, 1, 40), (12, 1, 40), (14, 4, 2), (15, 1, 40)}
        assert len(found) == 7  # item 1 is there twice
    assert benchmark_matches(table(spark, texts), items.limit(0)).count() == 0


def test_repeated_words_do_not_multiply(spark):
    passage = " ".join(["na"] * 150 + words(73, 50, 9000))
    docs = table(spark, ["na " * 300_000, "na " * 300_000 + passage, "na " * 30])
    found = benchmark_matches(docs, spark.createDataFrame([(1, passage)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["covered_words"]) for r in found} == {(0, 150), (1, 200)}


def test_repeated_seeds_keep_their_middle_places(spark):
    # the passage begins with words that the document repeats before and after it
    start, rest = words(74, 5, 9000), words(75, 5, 9000)
    docs = table(spark, [" ".join(start * 1000 + start + rest + start * 1000)])
    items = spark.createDataFrame([(1, " ".join(start + rest))], "item_id long, text string")
    found = benchmark_matches(docs, items).collect()
    assert [(r["covered_words"], r["longest_tile"]) for r in found] == [(10, 10)]


def test_both_ways_to_tiles_agree():
    rng = random.Random(76)
    for _ in range(300):
        passage, document = ([rng.randrange(3) for _ in range(rng.randrange(1, n))] for n in (25, 60))
        equal = {(p, d) for p, a in enumerate(passage) for d, b in enumerate(document) if a == b}
        matches = []
        for p, d in equal:
            if (p - 1, d - 1) not in equal:
                n = 1
                while (p + n, d + n) in equal:
                    n += 1
                matches += [(p, d, n)] if n >= 3 else []
        hashes = [np.array([7919 * w + 104729 for w in side], dtype=np.uint64) for side in (passage, document)]
        assert search_tiles(*hashes, 3) == tile(matches, 3)


def test_repetition_matches_plain_counts(spark):
    texts = odd_texts() + [" ".join(words(i, 200, 3 + i)) for i in range(8)]
    texts += ["a b\na b\n\n\n c\na b", " ".join(["again"] * 500), "\n".join([" ".join(words(9, 30))] * 3)]
    got = {r["doc_id"]: r for r in repetition.measure_repetition(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        places = {}
        for k in range(len(w) - 7):
            places.setdefault(tuple(w[k:k + 8]), []).append(k)
        covered = {k + j for v in places.values() if len(v) > 1 for k in v for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected, i
    assert got[len(texts) - 2]["longest_repeat"] == 499


@pytest.fixture
def tokenizer_file():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizer")
    return path


def test_packing_is_a_round_trip(spark, tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    texts = odd_texts() + ["<|endoftext|> it's 12 o'clock", "a <|endoftext|> b<|endoftext|>", "<|endof", "text|> c", "tail  ", " 　 wide"] + [" ".join(words(i, 300)) for i in range(40)]
    pieces = pack_documents(table(spark, texts).repartition(4), tokenizer_file, size=256, windows=3).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4")
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and set(own.doc_tokens) == {len(ids)}
    used = pieces.groupby("sequence_id").length.sum()
    assert used.max() == 256 and (used < 256).sum() <= 1
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()


def sentences(seed, n, extra=()):
    rng = random.Random(seed)
    out = words(seed, n, 4000)
    for word in extra:
        out.insert(rng.randrange(len(out)), word)
    return " ".join(out)


def test_toxicity_finds_disguised_words(spark):
    # made-up insults; some forms are only in the held-out texts
    insults = ["grumblewort", "snivelpuff", "dungbrain"]
    sample = pd.DataFrame([(sentences(i, 80, [insults[i % 3]] if i % 2 else []), i % 2) for i in range(400)], columns=["text", "label"])
    model = train_toxicity(sample)
    toxic = [sentences(900 + i, 80, [w]) for i, w in enumerate([*insults, "Snivelpuff!", "grummblewort", "dung-brain", "s n i v e l p u f f"])]
    clean = [sentences(950 + i, 80) for i in range(20)]
    rows = score_toxicity(table(spark, odd_texts()[:6] + toxic + clean), model, keep=["doc_id", "score"]).toPandas().sort_values("doc_id")
    found = rows.toxicity.to_numpy()
    assert (found[:3] == 0).all() and (found[6:13] >= 0.7).all() and (found[13:] < 0.7).all()
    assert 0 <= found.min() and found.max() <= 1


def test_quality_learns_from_document_labels(spark):
    def text(i):
        good = sentences(i, 150)
        return good if i % 2 else good[:400] + " | ".join(words(i, 100)).upper()
    sample = pd.DataFrame([(text(i), i % 2) for i in range(300)], columns=["text", "label"])
    model = train_quality(sample, steps=200)
    rows = score_quality(table(spark, [None, " "] + [text(i) for i in range(1000, 1060)]), model).toPandas().sort_values("doc_id")
    assert (rows.quality[:2] == 0).all()
    assert ((rows.quality[2:] >= 0.5) == [i % 2 == 1 for i in range(1000, 1060)]).mean() > 0.95


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
def test_training_without_both_labels(train):
    train(pd.DataFrame({"text": [], "label": []}))
    train(pd.DataFrame({"text": ["only one"], "label": [1]}))


def test_fluency_sums_the_words_of_a_text(spark):
    docs = table(spark, odd_texts() + ["the cat sat on the mat"] * 30 + ["mat the on sat cat the"])
    counted = count_words(docs)
    frequent = frequent_words(counted)
    counts = count_windows(docs, frequent)
    assert counts.sum() == sum(len(WORD.findall(t or "")) for t in odd_texts()) + 31 * 6
    model = train_masked_model(counts, frequent, steps=150)
    assert np.allclose(np.exp(model.log_probability.reshape(-1, CLASSES)).sum(axis=1), 1, atol=1e-3)
    rows = {r["doc_id"]: r for r in score_fluency(docs, model, counted).collect()}
    assert rows[0]["log_probability"] == 0 and rows[0]["mean_log_probability"] is None
    assert rows[10]["log_probability"] > rows[40]["log_probability"]


@pytest.mark.parametrize("common_share", [2.0 ** -20, 0.02, 2.0])
def test_fluency_tells_apart_words_of_one_ending(spark, monkeypatch, common_share):
    monkeypatch.setattr(language_model, "COMMON_SHARE", common_share)
    known = " ".join(f"w{i}" for i in range(150))
    # made up for the test: "qzing" is gibberish with the ending of "morning"
    docs = table(spark, [known] * 20 + ["w1 morning w2"] * 9 + ["w1 qzing w2", None])
    counted = count_words(docs)
    frequent = frequent_words(counted)
    model = train_masked_model(count_windows(docs, frequent), frequent, steps=20)
    rows = {r["doc_id"]: r for r in score_fluency(docs, model, counted).collect()}
    assert len(rows) == 31 and rows[30]["n_words"] == 0
    assert rows[20]["log_probability"] - rows[29]["log_probability"] == pytest.approx(np.log(9))
    unseen = score_fluency(table(spark, ["w1 xxing w2"]), model, counted).first()
    assert unseen["log_probability"] == pytest.approx(rows[29]["log_probability"])
