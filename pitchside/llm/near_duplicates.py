"""Groups of documents whose word shingles overlap by 80 % or more.

A document is the multiset of its runs of five words.  BagMinHash signatures,
whose components agree between two documents with a probability equal to their
weighted Jaccard similarity, are cut into bands; documents that share a band are
compared.  Documents with equal multisets are one from the start.

Every document is first compared with one other that it shares a bucket with: the one
with the smallest share of shingles that no other document has.  Copies that were edited
apart from each other are all close to their source, whose text lives on in them, but not
always to each other.  In buckets that still hold different groups after that, all
documents meet one more.  What then belongs together is known; only pairs that are still in
different groups are compared after that, and only if the similarity asked for is
still possible: by their sizes, by the shingles that each shares with any document at
all, and because two similar documents share one of their rarest shingles.  So a
bucket of thousands of copies costs thousands of comparisons, not millions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.encoding import slices
from pitchside.llm.rows import batches_of, judged
from pitchside.llm.words import hash_words, mix, shingles
from pitchside.operators.components import connected_components
from pitchside.session import materialize, ship_python_code

WORDS = 5
SIMILARITY = 0.8
#: Two documents at similarity 0.8 share no band with probability (1 - 0.8**5)**25 = 0.00005.
BANDS, ROWS = 25, 5
#: Points drawn at once, which bounds the memory of a task.
POINTS = 200_000
#: Texts or pairs of shingle lists that Python holds at once.
BATCH = 1000


def bag(shingle: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their texts and how often they occur."""
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])])) if len(text) else np.zeros(0, int)
    return shingle[new], text[new], np.diff(np.append(new, len(text)))


def signatures(shingle: np.ndarray, text: np.ndarray, count: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash: a row of ``size`` numbers for each text.

    Each shingle has Poisson processes over time, one for each of the weight
    ranges [0, 1), [1, 2), [2, 4), [4, 8) and so on, as frequent as the range is
    wide.  A point falls on one component and one weight and counts for texts that
    hold the shingle more often than that.  A component's value is the time of its
    earliest point.  Points are drawn in order of time, so that drawing stops as
    soon as all components of a text have one: about size * ln(size) points,
    however long the text.  Texts without shingles get infinity.
    """
    weight = np.bincount(text, count, minlength=texts)
    earliest = np.full((texts, size), np.inf)
    until = np.divide(math.log(size) + 4, weight, out=np.zeros(texts), where=weight > 0)
    levels = np.ceil(np.log2(count)).astype(int) + 1
    row = np.repeat(np.arange(len(count)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0)
    width = np.where(level > 0, low, 1)
    seed = mix(shingle[row] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    row_text, most = text[row], count[row]
    while len(row_text):
        # Short texts need many points of each shingle, long ones few.
        short = weight[row_text] < 200
        for every, step in ((np.flatnonzero(short), 48), (np.flatnonzero(~short), 3)):
            for i in range(0, len(every), POINTS // step):
                some = every[i:i + POINTS // step]
                time, drawn = np.zeros(len(some)), 0
                while len(some):
                    k = np.arange(drawn, drawn + step, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    x = mix(seed[some][:, None] + k)
                    gap = -np.log((np.right_shift(x, np.uint64(11)) + 0.5) * 2.0**-53) / (width[some] * size)[:, None]
                    gap[:, 0] += time
                    times = np.cumsum(gap, axis=1)
                    y = mix(x)
                    part = (np.bitwise_and(y, np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
                    at = low[some][:, None] + width[some][:, None] * (np.right_shift(y, np.uint64(32)) * 2.0**-32)
                    ok = (times <= until[row_text[some]][:, None]) & (at < most[some][:, None])
                    slot = row_text[some][:, None] * size + part.astype(np.int64)
                    np.minimum.at(earliest.reshape(-1), slot[ok], times[ok])
                    time, drawn = times[:, -1], drawn + step
                    going = time <= until[row_text[some]]
                    some, time = some[going], time[going]
        missing = np.isinf(earliest).any(axis=1) & (weight > 0)
        until *= 2
        again = missing[row_text]
        row_text, seed, low, width, most = row_text[again], seed[again], low[again], width[again], most[again]
    return earliest


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def sign_documents(docs: DataFrame) -> DataFrame:
    """doc_id, ``size`` (shingles), ``print_a`` and ``print_b``, equal for equal
    multisets, and ``bands``.  Documents without a word have size 0."""
    ship_python_code()

    def sign(batches):
        for batch in (x for whole in batches for x in slices(whole, "text")):
            n = batch.num_rows
            words = hash_words(batch["text"])
            shingle, text, count = bag(*shingles(words, WORDS)[:2])
            times = signatures(shingle, text, count, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            key = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :] * np.uint64(0xD1342543DE82EF95)
            for i in range(ROWS):
                key = mix(key ^ np.ascontiguousarray(times[:, :, i]).view(np.uint64))
            prints = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
            for i, total in enumerate(prints):
                np.add.at(total, text, mix(shingle + np.uint64(i)) * count.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.bincount(text, count, minlength=n).astype(np.int64)), pa.array(_signed(prints[0])), pa.array(_signed(prints[1])),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)), pa.array(_signed(key.reshape(-1))))],
                names=["doc_id", "size", "print_a", "print_b", "bands"])

    return docs.mapInArrow(sign, "doc_id long, size long, print_a long, print_b long, bands array<long>")


def shingle_lists(docs: DataFrame) -> DataFrame:
    """doc_id and all shingles of its text in ascending order.  A shingle's second,
    third and later occurrences count as shingles of their own."""
    ship_python_code()

    def make(batches):
        for batch in (x for whole in batches for x in slices(whole, "text")):
            shingle, text, count = bag(*shingles(hash_words(batch["text"]), WORDS)[:2])
            row = np.repeat(np.arange(len(count)), count)
            again = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            shingle, text = mix(shingle[row] + again.astype(np.uint64)).view(np.int64), text[row]
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=batch.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(shingle[np.lexsort((shingle, text))]))], names=["doc_id", "shingles"])

    return docs.mapInArrow(make, "doc_id long, shingles array<long>")


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sets."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return int((both[1:] == both[:-1]).sum())


def verify_pairs(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose multisets overlap by SIMILARITY or more."""
    ship_python_code()

    def check(batches):
        for batch in batches:
            left, right = batch["left"], batch["right"]
            good = []
            for i in range(batch.num_rows):
                x, y = left[i].values.to_numpy(), right[i].values.to_numpy()
                shared = overlap(x, y)
                good.append(shared >= SIMILARITY * (len(x) + len(y) - shared) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = lists.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = lists.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def _possible(x: str, y: str):
    """Whether two documents can be similar enough, by their sizes and the
    shingles that each has in common with any other candidate."""
    most = F.least(F.col(f"{x}.common"), F.col(f"{y}.common"))
    return (1 + SIMILARITY) * most >= SIMILARITY * (F.col(f"{x}.size") + F.col(f"{y}.size")) - 1e-6


def rarest_shingles(lists: DataFrame) -> DataFrame:
    """``few`` and ``more`` of each document's rarest shingles, as 32-bit hashes.

    If two documents are similar enough, one of the ``few`` of the shorter one is among
    the ``more`` of the longer one: they can't miss so many and still overlap by
    SIMILARITY.
    """
    each = lists.select("doc_id", F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("often"))
    ordered = F.array_sort(F.collect_list(F.struct("often", "shingle")))
    short = each.join(often, "shingle").groupBy("doc_id").agg(ordered.alias("o")).select("doc_id", F.size("o").alias("n"), F.transform("o.shingle", lambda x: F.hash(x)).alias("o"))
    first = lambda share: F.slice("o", 1, (F.col("n") - F.ceil(share * F.col("n") - 1e-6) + 1).cast("int"))
    return short.select("doc_id", first(2 * SIMILARITY / (1 + SIMILARITY)).alias("few"), first(SIMILARITY).alias("more"))


def _joined_so_far(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for the nodes of links (a, b): the smallest node within three
    links.  That tells most groups apart from the rest, but not every one in full."""
    both = links.union(links.select("b", "a")).toDF("node", "near").distinct()
    least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("component"))
    for _ in range(2):
        near = least.select(F.col("node").alias("near"), "component")
        least = both.join(near, "near").groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("component"))
    return least


def _undecided(buckets: DataFrame, sizes: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of those buckets that hold documents of different groups."""
    known = sizes.join(groups, F.col("doc_id") == F.col("node"), "left").select("doc_id", "size", "common", F.coalesce("component", "doc_id").alias("component"))
    members = materialize(buckets.select("band", "doc_id").join(known, "doc_id"), "members")
    mixed = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("band")
    return materialize(members.join(mixed, "band", "left_semi"), "members")


def find_groups(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest doc_id of its group, one row per
    doc_id.

    Documents of one to four words match only their equals.  Documents without a
    word (null and empty texts among them) match none.  A repeated doc_id joins the
    groups of all its rows.  Rows without a doc_id are left out, and other columns
    are ignored.
    """
    with batches_of(docs.sparkSession, BATCH):
        return _find_groups(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null"))


def _find_groups(docs: DataFrame) -> DataFrame:
    signed = materialize(sign_documents(docs), "signatures")
    prints = ["print_a", "print_b"]
    classes = materialize(
        signed.filter("size > 0").groupBy(*prints).agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("size").alias("size")), "texts")

    keyed = classes.select("doc_id", "size", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    buckets = materialize(keyed.join(shared, "band"), "buckets")
    candidates = buckets.select("doc_id").distinct()
    lists = materialize(shingle_lists(docs.join(candidates, "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "shingles")

    # Shingles that no other candidate has can't be shared with any.
    lone = (lists.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
            .filter("doc_id = last").groupBy("doc_id").agg(F.sum("n").alias("lone")))
    sizes = lists.select("doc_id", F.size("shingles").alias("size")).join(lone, "doc_id", "left").select(
        "doc_id", "size", (F.col("size") - F.coalesce("lone", F.lit(0))).alias("common"))
    sizes = materialize(sizes.filter(F.col("common") >= SIMILARITY * F.col("size") - 1e-6), "sizes")

    known = buckets.select("band", "doc_id").join(sizes, "doc_id")
    hub = F.struct((F.col("common") / F.col("size")).alias("shared"), F.bitwise_not("doc_id").alias("order"), "doc_id", "size", "common")
    hubs = known.groupBy("band").agg(F.max(hub).alias("hub")).select("band", "hub.*")
    met = known.alias("x").join(hubs.alias("y"), "band").filter((F.col("x.doc_id") != F.col("y.doc_id")) & _possible("x", "y"))
    pairs = met.groupBy(F.col("x.doc_id").alias("a")).agg(F.max(F.struct("y.shared", "y.order", "y.doc_id")).alias("hub")).select("a", F.col("hub.doc_id").alias("b"))
    links = materialize(verify_pairs(pairs, lists), "links")

    # Near copies that differ too much from their first partner meet one more in each bucket.
    members = _undecided(buckets, sizes, _joined_so_far(links))
    others = members.groupBy("band").agg(F.min_by(F.struct("doc_id", "size", "common", "component"), F.xxhash64("doc_id")).alias("hub")).select("band", "hub.*")
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & _possible("x", "y")
    pairs = members.alias("x").join(others.alias("y"), apart).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    links = materialize(links.union(verify_pairs(pairs, lists)), "links")

    members = _undecided(buckets, sizes, _joined_so_far(links))
    rare = rarest_shingles(lists.join(members.select("doc_id").distinct(), "doc_id", "left_semi"))
    bands = members.groupBy("doc_id").agg(F.collect_set("band").alias("bands"))
    members = materialize(members.join(rare, "doc_id").join(bands, "doc_id"), "members")
    share_rare = F.when(F.col("x.size") <= F.col("y.size"), F.arrays_overlap("x.few", "y.more")).otherwise(F.arrays_overlap("x.more", "y.few"))
    # A pair that shares several buckets comes from one of them.
    once = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component")) & _possible("x", "y") & share_rare & once
    apart = members.alias("x").join(members.alias("y"), apart).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    more = materialize(verify_pairs(apart, lists), "links")
    groups = connected_components(links.union(more))

    texts = classes.select(*prints, F.col("doc_id").alias("node")).join(groups, "node", "left").select(
        *prints, F.coalesce("component", "node").alias("class_id"))
    # A doc_id with several texts ties their groups together.
    found = signed.select("doc_id", *prints, "size").join(texts, prints, "left").select(
        "doc_id", F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"))
    return found.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies: that with the smallest doc_id.

    Rows are told apart by their texts, so a doc_id with two different texts keeps both.
    Texts without a word are copies of each other only under one doc_id.
    """
    text_hash = F.xxhash64("text")
    groups = find_groups(docs.select(text_hash.alias("doc_id"), "text")).select(F.col("doc_id").alias("hash"), "class_id")
    wordless = ~F.coalesce(F.col("text").rlike("[0-9A-Za-z]|[^\\x00-\\x7F]"), F.lit(False))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("hash").alias("text_hash"))).alias("first")
    rows = docs.select("doc_id", text_hash.alias("hash"), F.when(wordless, F.col("doc_id")).alias("own"))
    texts = rows.groupBy("hash", "own").agg(F.min("doc_id").alias("doc_id"))
    kept = texts.join(groups, "hash").groupBy("class_id", "own").agg(first).select(F.col("first.id").cast("long").alias("id"), "first.text_hash")
    return judged(docs, kept, "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")
