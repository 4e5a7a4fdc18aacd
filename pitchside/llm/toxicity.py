"""Toxicity scores from two Kneser-Ney language models, one per class.

A word's likelihood in toxic or in ordinary text is its Kneser-Ney continuation
probability there: how many different words it follows, not how often it occurs,
so that copies of one text count once.  Both models discount their counts and back
off to the same counts over all labelled texts, which leaves rare words neutral.  A
text is as toxic as its most toxic words: its score comes from the mean log-likelihood
ratio of the TOP_WORDS that speak most for the toxic class, whatever its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.encoding import slices
from pitchside.llm.words import Words, hash_words, mix
from pitchside.session import materialize, ship_python_code

#: Taken off every count and given to the shared backoff: a word needs more than so
#: many different words before it in one class to speak for that class.
DISCOUNT = 5
TOP_WORDS = 2
#: Words of the model that each task loads at a time; a larger model takes several scans.
PART_WORDS = 1_000_000
#: Labels that are broadcast to the texts, at most (some 50 MB); beyond, Spark shuffles.
MAX_BROADCAST = 2_000_000
#: Labelled documents that the scores are calibrated on, at most.
CALIBRATION_ROWS = 20_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _followed(batches, toxic: str = "toxic"):
    """The distinct pairs of a word and the one before it, by class."""
    for batch in (x for whole in batches for x in slices(whole, "text")):
        words = hash_words(batch["text"])
        if len(words.hash) == 0:
            continue
        before = np.concatenate([np.zeros(1, np.uint64), words.hash[:-1]])
        before[np.concatenate([[True], words.text[1:] != words.text[:-1]])] = 0
        pairs = mix(before * _ODD + words.hash)
        label = batch[toxic].to_numpy(zero_copy_only=False)[words.text] == 1
        for kind in (False, True):
            own, first = np.unique(pairs[label == kind], return_index=True)
            word = words.hash[label == kind][first]
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(own.view(np.int64)), pa.array(np.full(len(own), kind))], names=["word", "pair", "toxic"])


def train_model(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``ratio``, its log-likelihood in toxic text
    less that in ordinary text, from all documents that have a label: every word that
    speaks for the toxic class."""
    ship_python_code()
    labels = labels.select("doc_id", "toxic").filter("toxic is not null").dropDuplicates(["doc_id"])
    if labels.count() <= MAX_BROADCAST:
        labels = F.broadcast(labels)
    labelled = docs.select("doc_id", "text").join(labels, "doc_id")
    pairs = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(_followed, "word long, pair long, toxic boolean")
    pairs = pairs.groupBy("word", "pair").agg(F.max(F.col("toxic").cast("int")).alias("toxic"), F.max((~F.col("toxic")).cast("int")).alias("ordinary"))
    counts = materialize(pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count("*").alias("either")), "followed")
    total = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("toxic", "ordinary", "either")),
                       *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_given") for c in ("toxic", "ordinary"))).first()
    if not total["toxic"] or not total["ordinary"]:
        return counts.select("word", F.lit(0.0).alias("ratio")).limit(0)

    def likelihood(kind: str):
        shared = total[f"{kind}_given"] * F.col("either") / total["either"]
        return (F.greatest(F.col(kind) - DISCOUNT, F.lit(0)) + shared) / total[kind]

    ratio = F.log(likelihood("toxic") / likelihood("ordinary"))
    return materialize(counts.filter(F.col("toxic") > DISCOUNT).select("word", ratio.alias("ratio")).filter("ratio > 0"), "model")


def _top_ratios(words: Words, texts: int, known: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """The ratios of each text's TOP_WORDS, highest first; words outside the model count 0."""
    top = np.zeros((texts, TOP_WORDS))
    if len(known) and len(words.hash):
        word = words.hash.view(np.int64)
        place = np.minimum(np.searchsorted(known, word), len(known) - 1)
        hit = np.flatnonzero(known[place] == word)
        value, text = ratio[place[hit]], words.text[hit]
        order = np.lexsort((-value, text))
        value, text = value[order], text[order]
        rank = np.arange(len(text)) - np.searchsorted(text, text)
        leading = rank < TOP_WORDS
        top[text[leading], rank[leading]] = value[leading]
    return top


def _scan(docs: DataFrame, known: np.ndarray, ratio: np.ndarray) -> DataFrame:
    """doc_id, ``text_hash`` and ``top``, the ratios of the text's top words among ``known``."""
    def run(batches):
        for batch in (x for whole in batches for x in slices(whole, "text")):
            top = _top_ratios(hash_words(batch["text"]), batch.num_rows, known, ratio)
            lists = pa.ListArray.from_arrays(np.arange(0, top.size + 1, TOP_WORDS, dtype=np.int32), pa.array(top.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], lists], names=["doc_id", "text_hash", "top"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, top array<double>")


def measure(docs: DataFrame, model: DataFrame) -> DataFrame:
    """doc_id and ``lean``, the mean log-likelihood ratio of the text's top words."""
    ship_python_code()
    parts = max(1, -(-model.count() // PART_WORDS))
    found = None
    for part in range(parts):
        own = model.filter(F.pmod("word", F.lit(parts)) == part).toPandas().sort_values("word")
        scanned = _scan(docs, own["word"].to_numpy(np.int64), own["ratio"].to_numpy(float))
        if parts > 1:  # written at once, so that one part is held at a time
            scanned = materialize(scanned.groupBy("doc_id", "text_hash").agg(F.first("top").alias("top"), F.count("*").alias("copies")), "top-words")
        found = scanned if found is None else found.union(scanned)
    if parts > 1:
        top = F.slice(F.sort_array(F.flatten(F.collect_list("top")), asc=False), 1, TOP_WORDS)
        found = found.groupBy("doc_id", "text_hash").agg(top.alias("top"), F.first("copies").alias("copies"))
        found = found.select("doc_id", "top", F.explode(F.sequence(F.lit(1), "copies")))
    return found.select("doc_id", (F.aggregate("top", F.lit(0.0), lambda total, x: total + x) / TOP_WORDS).alias("lean"))


def calibrate(lean: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and centre of a logistic curve from ``lean`` to the share of toxic texts,
    both classes weighing the same."""
    if not toxic.any() or toxic.all():
        return 1.0, float(lean.max(initial=0)) + 1 if not toxic.any() else -1.0
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    scale = max(float(lean.std()), 1e-6)
    x, beta = np.column_stack([lean / scale, np.ones(len(lean))]), np.zeros(2)
    for _ in range(50):  # Newton's method with a small ridge, which bounds the slope
        p = 1 / (1 + np.exp(-x @ beta))
        ridge = np.array([1e-3, 0])
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-9), x.T @ (weight * (toxic - p)) - ridge * beta)
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    slope = max(beta[0] / scale, 1e-6)
    return slope, -beta[1] / slope


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and ``score`` from 0 to 1 for every row of ``docs``.

    ``labels`` has doc_id and toxic (1 or 0; null is ignored).  Null and empty texts
    get the score of a text without a toxic word.  Repeated rows and null doc_ids stay,
    other columns are ignored.  Without labels of both classes no word speaks for
    either, and all rows get the same score.
    """
    measured = materialize(measure(docs, train_model(docs, labels)), "leanings")
    sample = (measured.join(labels.select("doc_id", "toxic").filter("toxic is not null").dropDuplicates(["doc_id"]), "doc_id")
              .select("lean", "toxic", F.xxhash64("doc_id").alias("pick")).orderBy("pick", "lean").limit(CALIBRATION_ROWS).toPandas())
    slope, centre = calibrate(sample["lean"].to_numpy(float), sample["toxic"].to_numpy() == 1)
    return measured.select("doc_id", (1 / (1 + F.exp(-F.lit(slope) * (F.col("lean") - F.lit(centre))))).alias("score"))
