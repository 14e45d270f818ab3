"""Passages found verbatim in documents, and programs loaded from files."""

import json
import random

import pytest

from ragweave.plans.retrieval import relevant_documents
from ragweave.sources.programs import load_program_files


@pytest.mark.parametrize("block_items", [10_000, 7])
def test_relevant_documents_match_plain_search(spark, block_items):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "streaming", "engine", "res", "restarts", "---", "Über", "a.b", "x"], k=rng.randrange(1, 12))) for _ in range(60)]
    texts += ["the streaming engine restarts", "res", None, ""]
    passages = ["reaming engine res", "---", "no such thing", "Engine", None, "streaming\tengine"]
    for text in texts[:40]:  # cut anywhere, also inside words
        a = rng.randrange(len(text))
        passages.append(text[a:a + rng.randrange(1, 20)])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    expected = sorted((i, d) for i, p in enumerate(passages) for d, t in enumerate(texts) if p is not None and t is not None and p in t)
    assert sorted(map(tuple, relevant_documents(bench, docs, block_items).collect())) == expected


def test_programs_load_from_saved_files(spark, tmp_path):
    full = {"retriever": {"k": 5, "other": 1}, "lm": None, "metadata": {"dependency_versions": {"python": "3.10", "abc": None}},
            "response_generator": {"traces": [], "train": [], "lm": None, "demos": [{"question": "q\\n", "response": "r"}] * 2,
                                   "signature": {"instructions": "Answer.", "fields": [{"prefix": "Question:", "description": "${question}"}]}}}
    files = {"12.json": full, "7.json": {"response_generator": {"demos": []}}, "tuned.json": full}
    for name, content in files.items():
        (tmp_path / name).write_text(json.dumps(content, indent=2))
    rows = {r["program_id"]: r for r in load_program_files(spark, str(tmp_path)).collect()}
    assert len(rows) == 3 and {7, 12} < set(rows)
    assert rows[12].asDict(recursive=True) == {
        "program_id": 12, "k": 5, "instructions": "Answer.", "fields": [{"prefix": "Question:", "description": "${question}"}],
        "demos": [{"question": "q\\n", "response": "r"}] * 2,
        "dependency_versions": [{"package": "abc", "version": None}, {"package": "python", "version": "3.10"}]}
    assert rows[7]["demos"] == [] and rows[7]["k"] is None and rows[7]["dependency_versions"] is None
