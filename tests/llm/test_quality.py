"""Which rows the quality rules keep."""

from pitchside.llm.quality import keep_good


def test_each_row_is_judged_by_its_own_text(spark):
    good, poor = " ".join(f"word{i}" for i in range(80)), "too short"
    docs = spark.createDataFrame([(1, good), (1, poor), (None, good), (None, poor)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert sorted((str(r.doc_id), r.text == good) for r in keep_good(docs, labels).collect()) == [("1", True), ("None", True)]
