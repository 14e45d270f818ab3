"""Divergence of sources against exact plain counts, on made-up documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ragweave.llm import source_divergence as sd

SCHEMA = "text string, lang string, source string, term string, n long, total long, vector string"


def expected_rows(docs, min_docs=10, top=10):
    found, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in found[lang].items() if n >= min_docs]
        total = sum((counts[lang, s] for s in sources), Counter())

        def share(count):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (n + 2 * len(kept)) for t in kept}

        q, p = share(total), {s: share(counts[lang, s]) for s in sources}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(p[s][t], q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out |= {(lang, s, part, *item, rank) for rank, item in enumerate(items[:most], 1)}
    return out


def made_up_documents():
    rng, docs = random.Random(4), []
    words = ["Über", "über", "the", "THE", "a1b", "naïve", "漢字", "x_y", "İ", "😀go", *(f"{a}{b}" for a in "abcdefgh" for b in "klmnop")]
    for i in range(900):
        lang, source = rng.choice(["en", "en", "12", "", None]), rng.choice(["s0", "s0", "s1", "ß", "", None])
        drawn = rng.choices(words, weights=[1 + (len(w) * (3 if source == "s1" else 5)) % 7 for w in words], k=rng.randrange(25))
        docs.append((" ".join(drawn) + rng.choice(["", ", \x00", "\n\n"]), lang, source, "x", 1, 2, "y"))
    docs += [(None, "en", "none", "x", 1, 2, "y"), ("too few documents", "fr", "a", "x", 1, 2, "y"), ("", "fr", "b", "x", 1, 2, "y")]
    return docs + docs[:40]


def test_divergence_matches_exact_counts(spark, monkeypatch):
    docs = made_up_documents()
    expected = expected_rows(docs)
    table = spark.createDataFrame(docs, SCHEMA).repartition(3)
    assert {tuple(r) for r in sd.source_divergence(table).collect()} == expected
    monkeypatch.setattr(sd, "BLOCK_TERMS", 7)
    monkeypatch.setattr(sd, "HELD_TERMS", 100)
    monkeypatch.setattr(sd, "SLICE_BYTES", 50)
    monkeypatch.setattr(sd, "LANGS_PER_PASS", 3)
    rows = sd.source_divergence(table).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert {r[0] for r in expected} == {"en", "12", "", "fr"}


def test_divergence_of_nothing(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_probability_is_exact_for_large_counts():
    counts = np.array([0, 7, 10**12, 3 * 10**14])
    assert sd.probability(counts, np.array(4 * 10**14), 12).tolist() == [1 + 10**9 * (int(c) + 2) // (4 * 10**14 + 24) for c in counts]
