"""Documents that hold passages of benchmark items, some words of them changed.

Spaced seeds are fixed masks over eight tokens in a row that look at five of them.
A changed word spoils only the masks that look at it, so a passage with
substitutions still shares a hash with the benchmark.  Short items are cut into one
part more than words may differ, so that one part stays whole and is found as it is.
Around every hit the two texts are laid side by side and their equal words counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.rows import whole_rows
from pitchside.session import materialize

#: Places among the tokens of a window that each mask looks at.
MASKS = [(0, 1, 2, 4, 5), (0, 3, 5, 6, 7), (1, 2, 3, 6, 7)]
SPAN = 8
#: A document is contaminated where at least SHARE of this many words in a row,
#: or of the whole item if it is shorter, equal those of an item.
PASSAGE = 13
SHARE = 0.75
#: Words of the shortest item that is searched for; fewer stand in any text.
LEAST = 3
#: Benchmark hashes that are broadcast, at most (some 50 MB); beyond, Spark shuffles.
MAX_BROADCAST = 1_000_000


def tokens(text: Column) -> Column:
    """Hashes of the words: runs of letters, digits and characters beyond ASCII, lower case."""
    words = F.array_remove(F.split(F.lower(text), "[\\x00-/:-@\\[-`{-\\x7f]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seeds(texts: DataFrame, key: str, words: str) -> DataFrame:
    """``key``, ``seed`` and ``at``: the hashes of every window of ``words`` under every mask,
    with the window's place.  Texts shorter than a window have none."""
    last = F.size(words) - SPAN
    windows = texts.select(key, words, F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    # Plain columns instead of a function over an array, which Spark would not compile.
    under = [F.xxhash64(F.lit(i), *[F.get(F.col(words), F.col("at") + x) for x in mask]) for i, mask in enumerate(MASKS)]
    return windows.select(key, F.explode(F.array(*under)).alias("seed"), "at")


def _runs(words: str, size: int) -> Column:
    """Hashes of every ``size`` words in a row, with their place."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(_run(words, i, F.lit(size)).alias("seed"), i.alias("at")))


def _run(words: str, start: Column, size: Column) -> Column:
    """Hash of two or three words in a row."""
    third = F.when(size > 2, F.get(F.col(words), start + 2))
    return F.xxhash64(-size, F.get(F.col(words), start), F.get(F.col(words), start + 1), third)


def _parts() -> tuple[Column, Column]:
    """The first words of each part of a short ``item``, and how many words those are."""
    size = F.size("item")
    parts = size - F.ceil(SHARE * size).cast("int") + 1
    run = F.floor(size / parts).cast("int")
    start = lambda j: F.floor(j * size / parts).cast("int")
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda j: F.struct(_run("item", start(j), run).alias("seed"), start(j).alias("at"))), run


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and item that share a passage: doc_id, item_id,
    ``start`` (place of the passage's first word in the document), ``n_words`` and
    ``n_equal``.

    Null and empty texts match nothing, and neither do items under three words.
    Repeated rows count once, rows without a doc_id or item_id are left out, other
    columns are ignored.
    """
    items = items.select("item_id", tokens(F.col("text")).alias("item")).filter("item_id is not null and item is not null").distinct()
    items = materialize(items, "items")
    parts, run = _parts()
    short = items.filter(F.size("item").between(LEAST, PASSAGE))
    runs = [r.run for r in short.select(run.alias("run")).distinct().collect()]  # two and three at most
    seeds = _seeds(items, "item_id", "item").union(short.select("item_id", F.explode(parts).alias("s")).select("item_id", "s.*"))
    seeds = seeds.withColumnRenamed("at", "item_at")
    seeds = materialize(seeds.groupBy("seed").agg(F.collect_set(F.struct("item_id", "item_at")).alias("from")), "seeds")
    if seeds.count() <= MAX_BROADCAST:
        seeds = F.broadcast(seeds)

    worded = docs.select("doc_id", tokens(F.col("text")).alias("words")).filter("doc_id is not null")
    looked_up = _seeds(worded, "doc_id", "words")
    for size in runs:
        looked_up = looked_up.union(worded.select("doc_id", F.explode(_runs("words", size)).alias("s")).select("doc_id", "s.*"))
    hits = (looked_up.join(seeds, "seed")
            .select("doc_id", "at", F.explode("from").alias("f"))
            .select("doc_id", "f.item_id", (F.col("at") - F.col("f.item_at")).alias("shift")).distinct())
    hits = materialize(hits, "hits")

    texts = docs.select("doc_id", "text").join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = texts.select("doc_id", tokens(F.col("text")).alias("words"))
    beside = hits.join(texts, "doc_id").join(items, "item_id")
    # The item's words and those of the document beside them, from where both have one.
    first = F.greatest(F.lit(0), -F.col("shift"))
    size = F.least(F.size("item"), F.size("words") - F.col("shift")) - first
    equal = F.zip_with(F.slice("item", first + 1, size), F.slice("words", first + F.col("shift") + 1, size), lambda a, b: (a == b).cast("int"))
    window = F.least(F.lit(PASSAGE), F.size("item"))
    laid = beside.select("doc_id", "item_id", "shift", first.alias("first"), equal.alias("equal"), window.alias("window")).filter(F.size("equal") >= F.col("window"))
    counts = F.transform(F.sequence(F.lit(0), F.size("equal") - F.col("window")),
                         lambda i: F.struct(F.aggregate(F.slice("equal", i + 1, F.col("window")), F.lit(0), lambda n, x: n + x).alias("n_equal"), (-i).alias("back")))
    best = laid.select("doc_id", "item_id", (F.col("first") + F.col("shift")).alias("from"), "window", F.array_max(counts).alias("best"))
    found = best.filter(F.col("best.n_equal") >= SHARE * F.col("window"))
    top = F.max(F.struct("best.n_equal", (F.col("from") - F.col("best.back")).alias("start"), F.col("window").alias("n_words")))
    return found.groupBy("doc_id", "item_id").agg(top.alias("top")).select("doc_id", "item_id", "top.start", "top.n_words", "top.n_equal")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text shares a passage with an item.

    Each row is judged by its own text, so a null or repeated doc_id makes no difference.
    Rows without a text stay.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_passages(texts, items).select(F.col("doc_id").alias("text_hash")).distinct()
    return whole_rows(docs).join(found, "text_hash", "left_anti").select("row.*")
