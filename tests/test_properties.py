"""Laws and round trips on small rows built here, odd rows included."""

import pytest
from pyspark.sql import functions as F
from ragweave.operators import corpus as K
from ragweave.operators import retrieval as R
from ragweave.operators import serving
from ragweave.operators import tuning as TU
from ragweave.sources import files as FS
from tests.oracle import spark_rows


def test_chunks_rebuild_text(spark):
    texts = ["", None, "a", "x" * 1000, "y" * 1001, "héllo wörld " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    chunks = K.chunk_documents(docs, size=1000, overlap=200)
    got = {}
    for r in chunks.orderBy("doc_id", "chunk_no").collect():
        got.setdefault(r.doc_id, []).append(r.chunk_text)
    for doc_id, text in enumerate(texts):
        if not text:
            assert doc_id not in got
            continue
        parts = got[doc_id]
        assert "".join(p[:800] for p in parts[:-1]) + parts[-1] == text


def test_keyed_split_ignores_partitioning_and_other_rows(spark):
    ex = spark.range(0, 2000).withColumnRenamed("id", "example_id")
    a = {r.example_id: r.split for r in TU.keyed_split(ex).collect()}
    b = {r.example_id: r.split for r in TU.keyed_split(ex.repartition(7).filter("example_id < 500")).collect()}
    assert all(a[k] == v for k, v in b.items())
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.65 <= share <= 0.75


def test_topk_fills_with_zero_scores_and_handles_empty_texts(spark):
    docs = spark.createDataFrame([("b", "alpha beta"), ("a", "gamma"), ("c", None), ("d", "!!!")],
                                 "key string, text string")
    qs = spark.createDataFrame([(1, "alpha"), (2, "   "), (3, "zeta")], "qid int, text string")
    hits = R.text_topk(qs, docs, 3, "qid", "text", ["key"], "text")
    rows = sorted((r.qid, r.rank, r.key, r.score) for r in hits.collect())
    assert rows[:3] == [(1, 1, "b", round(1 / 2 ** 0.5, 6)), (1, 2, "a", 0.0), (1, 3, "c", 0.0)]
    assert [r[2] for r in rows if r[0] == 2] == ["a", "b", "c"]
    # k above the corpus size returns every document once.
    assert R.text_topk(qs, docs, 10, "qid", "text", ["key"], "text").filter("qid = 1").count() == 4


def test_csv_round_trip_keeps_texts(spark, scratch):
    # Made-up sheet rows with quotes, commas, newlines and padding.
    rows = [(1, 'He said "hi", then\nleft', "  padded\tanswer "), (2, None, "x"), (3, "ünï", '""')]
    df = spark.createDataFrame(rows, "Row long, Question string, Answer string")
    FS.write_csv(df.coalesce(1), f"{scratch}/qa.csv")
    back = FS.scan_csv_multiline(spark, f"{scratch}/qa.csv")
    assert sorted(spark_rows(back.select(F.col("Row").cast("long"), "Question", "Answer")), key=repr) == \
        sorted(rows, key=repr)


def _brute_topk(qs, docs, k):
    out = {}
    for qid, qf in qs:
        a = set(qf or [])
        scored = []
        for key, df in docs:
            b = set(df or [])
            s = round(len(a & b) / (len(a) * len(b)) ** 0.5, 6) if a and b else 0.0
            scored.append((-s, key))
        out[qid] = [(key, -s) for s, key in sorted(scored)[:k]]
    return out


def test_blocked_topk_equals_brute_force_over_many_blocks(spark):
    import random
    rnd = random.Random(5)
    words = ["w%d" % i for i in range(12)]
    docs = [("d%03d" % i, rnd.sample(words, rnd.randint(0, 6))) for i in range(60)]
    docs += [("e000", None), ("e001", ["w1"]), ("e002", ["w1"])]  # empty and tied documents
    qs = [(i, rnd.sample(words, rnd.randint(0, 4))) for i in range(25)] + [(99, None)]
    dq = spark.createDataFrame(qs, "qid int, features array<string>")
    dd = spark.createDataFrame(docs, "key string, features array<string>")
    want = _brute_topk(qs, docs, 4)
    for bq, bd in [(3, 7), (1, 64), (1000, 1)]:
        got = {}
        for r in R.set_topk(dq, dd, 4, block_queries=bq, block_docs=bd).orderBy("qid", "rank").collect():
            got.setdefault(r.qid, []).append((r.key, r.score))
        assert got == want, (bq, bd)


def test_bootstrap_keeps_at_most_max_passing_runs_per_set(spark):
    # Made-up passing runs; the questions and answers are placeholders.
    runs = spark.createDataFrame([(i, f"q{i}", f"a{i}") for i in range(1, 11)],
                                 "example_id long, question string, response string")
    sets = TU.bootstrap_demo_sets(runs, n_sets=4, max_demos=3).collect()
    by_set = {}
    for r in sets:
        by_set.setdefault(r.set_id, []).append(r)
    assert sorted(by_set) == [1, 2, 3, 4]
    for rows in by_set.values():
        assert sorted(r.pos for r in rows) == [0, 1, 2]
        assert len({r.example_id for r in rows}) == 3
        assert all(r.question == f"q{r.example_id}" and r.response == f"a{r.example_id}" for r in rows)
    again = TU.bootstrap_demo_sets(runs.repartition(5), n_sets=4, max_demos=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, sets))
    few = TU.bootstrap_demo_sets(runs.filter("example_id <= 2"), n_sets=2, max_demos=3).collect()
    assert sorted((r.set_id, r.pos) for r in few) == [(1, 0), (1, 1), (2, 0), (2, 1)]
    assert TU.bootstrap_demo_sets(runs.filter("example_id < 0"), n_sets=2).count() == 0


def _in_order(text, parts):
    """Each part occurs in ``text`` after the previous one; returns the end."""
    pos = 0
    for p in parts:
        at = text.find(p, pos)
        assert at >= 0, (p[:60], text[pos:pos + 120])
        pos = at + len(p)
    return pos


def test_summary_and_comparison_equal_plain_counts(spark):
    from ragweave.operators import evaluation as EV
    # Made-up per-row results: errors, unjudged rows and a case missing on one side.
    rows = [
        (1, "a", "r", ["p"], 1.0, "YES", True, None),
        (1, "b", "r", ["p"], 0.5, "NO", False, None),
        (1, "c", None, [], None, None, False, "model timeout"),
        (1, "d", "r", ["p"], None, None, False, None),
        (2, "a", "r", ["p"], 1.0, "NO", False, None),
        (2, "b", "r", ["p"], 0.0, "YES", True, None),
        (2, "c", "r", ["p"], 1.0, "YES", True, None),
        (2, "e", "r", ["p"], 1.0, "YES", True, None),
    ]
    df = spark.createDataFrame(rows, "program_id long, request_id string, response string, "
                                     "context_uris array<string>, recall_at_5 double, verdict string, "
                                     "passed boolean, error string")
    got = {r.program_id: r for r in EV.evaluation_summary(df).collect()}
    for pid in (1, 2):
        mine = [r for r in rows if r[0] == pid]
        rec = [r[4] for r in mine if r[4] is not None]
        g = got[pid]
        assert (g.n_rows, g.n_errors, g.n_judged) == (
            len(mine), sum(r[7] is not None for r in mine), sum(r[5] is not None for r in mine))
        assert g.pass_rate == sum(r[6] for r in mine) / len(mine)
        assert g.mean_recall_at_5 == (sum(rec) / len(rec) if rec else None)
    c = EV.compare_programs(df, 1, 2).collect()
    assert len(c) == 1
    c = c[0]
    base = {r[1]: r[6] for r in rows if r[0] == 1}
    cand = {r[1]: r[6] for r in rows if r[0] == 2}
    cases = set(base) | set(cand)
    wins = sum(cand.get(x, False) and not base.get(x, False) for x in cases)
    losses = sum(base.get(x, False) and not cand.get(x, False) for x in cases)
    assert (c.baseline, c.candidate, c.n_cases, c.wins, c.losses, c.ties) == (
        1, 2, len(cases), wins, losses, len(cases) - wins - losses)
    assert c.baseline_pass_rate == sum(base.values()) / len(cases)
    assert c.candidate_pass_rate == sum(cand.values()) / len(cases)
    assert abs(c.delta - (c.candidate_pass_rate - c.baseline_pass_rate)) < 1e-12


def test_grounding_rows_do_not_grow_with_answer_tokens(spark):
    # answers and pages made up for the test
    cited = "retrieved array<struct<rank:int,doc_uri:string>>"
    log = spark.createDataFrame([("r1", None, 1, 200, "alpha beta gamma", [(1, "a"), (2, "b"), (3, "gone")]), ("r2", None, 1, 200, "", [(1, "a")]),
                                 ("r3", None, 2, 200, "alpha", [])], f"request_id string, ts timestamp, program_id long, status_code int, response string, {cited}")
    chunks = spark.createDataFrame([("a", "Alpha alpha"), ("a", "delta"), ("b", "beta alpha"), (None, "gamma"), ("b", None)], "source string, page_content string")
    found = serving.answer_grounding(log, chunks)
    assert {tuple(r)[:4] for r in found.collect()} == {("r1", 1, 3, 2), ("r2", 1, 0, 0), ("r3", 2, 1, 0)}
    assert "explode(_t" not in found._jdf.queryExecution().optimizedPlan().toString()
