"""The chunk table's texts are long, so they are shuffled once."""

from ragweave.operators.corpus import build_chunk_table


def test_every_text_is_shuffled_once(spark):
    rows = [("a", 1, "u", "one"), ("a", 1, "u", "one"), ("a", 2, "u", "two"), ("a", 2, "v", "two"), ("b", 1, None, "x"), ("b", 2, "u", " 　\n")]
    table, rejected = build_chunk_table(spark.createDataFrame(rows, "shard string, chunk_index long, source string, page_content string"))
    assert table._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(r["unique_chunk_index"] for r in table.collect()) == ["a:1", "b:1"]
    assert sorted((r["unique_chunk_index"], r["reason"]) for r in rejected.collect()) == [("a:2", "key_conflict")] * 2 + [("b:2", "blank_text")]
