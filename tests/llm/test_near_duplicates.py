"""Which rows stay when near copies are removed."""

from pitchside.llm.near_duplicates import keep_one_of_each


def test_rows_are_told_apart_by_text(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (2, text("b")), (2, text("b")), (3, text("a")), (3, text("c")), (4, text("c") + " end"), (5, None), (6, None), (6, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or "-")[0]) for r in kept) == [(1, "a"), (2, "b"), (3, "c"), (5, "-"), (6, "-")]
