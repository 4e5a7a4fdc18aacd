"""Passages with changed words, against counting the equal words.  All texts are made up for the tests."""

import itertools
from math import ceil

from pitchside.llm.contamination import drop_contaminated, find_passages


def test_every_fourth_word_or_one_word_of_a_short_item(spark):
    long, short = [f"a{i}" for i in range(40)], [f"b{i}" for i in range(8)]
    rows = [(1, " ".join(w if i % 4 else "other" for i, w in enumerate(long)))]
    rows += [(10 + at, " ".join(["before", *short[:at], "other", *short[at + 1:], "after"])) for at in range(8)]
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_passages(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found == {(1, 1), *((10 + at, 2) for at in range(8))}


def test_every_change_of_short_items(spark):
    """All ways to change so many words of items of 3 to 13 words, and one word more."""
    rows, expected = [], set()
    for n in range(3, 14):
        item, most = [f"w{n}x{i}" for i in range(n)], n - ceil(0.75 * n)
        for changes in (most, most + 1):
            for at in itertools.combinations(range(n), changes):
                if changes == most:
                    expected.add((len(rows), n))
                rows.append((len(rows), " ".join(["before", *("other" if i in at else w for i, w in enumerate(item)), "after"])))
    items = spark.createDataFrame([(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(3, 14)] + [(1, "before"), (2, "other after")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_passages(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found == expected


def test_each_row_is_judged_by_its_own_text(spark):
    item = "the answer to this question is four"
    rows = [(None, f"so {item} then", 1), (None, "clean", 2), (5, item.upper(), 3), (5, "clean as well", 4), (6, None, 5), (7, item, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash int")
    left = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns and sorted(r.text_hash for r in left.collect()) == [2, 4, 5]
