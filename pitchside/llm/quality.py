"""Quality rules for documents, learned as a decision list.

The rules are conjunctions of thresholds on simple statistics of a text.  They are
learned from labelled documents one at a time: a rule grows condition by condition
while that separates poor documents better, is pruned on labelled documents it
hasn't seen, and is kept only if it is precise there; the documents it covers are
then set aside and the next rule is sought.  The list becomes one Spark expression.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.encoding import slices
from pitchside.llm.rows import judged
from pitchside.session import materialize, ship_python_code

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Labelled documents that the rules are learned from, at most.
SAMPLE_ROWS = 40_000
#: Share of truly poor documents among those a rule covers, at least.
PRECISION = 0.9
#: Poor documents a rule must cover among those it is pruned on.
LEAST_COVERED = 3
MAX_RULES = 20
MAX_CONDITIONS = 4

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations", "n_lines"]


class Condition(NamedTuple):
    feature: str
    above: bool  #: whether the feature must be at least the threshold, else at most
    threshold: float


Rule = list[Condition]


def count_repeated(words: list[bytes]) -> int:
    """Words that stand in a run of three words that the text holds twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    often, total, until = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if often[run] > 1:
            total += i + 3 - max(i, until)
            until = i + 3
    return total


def count_text(text: str | None) -> tuple[int, ...]:
    """COUNTS of one text; all 0 for a null or empty one."""
    data = (text or "").encode()
    words = data.split()  # bytes split at the six ASCII white-space characters only
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda characters: len(data) - len(data.translate(None, characters))
    return (len(words), len(text or "") - without(SPACE), without(SYMBOLS), len(lines) - len(set(lines)), count_repeated(words),
            without(CAPITALS), without(b"!"), len(lines))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, ``text_hash`` and COUNTS of every whole text.  Repeated rows and null doc_ids stay,
    other columns are ignored."""
    ship_python_code()

    def count(batches):
        for batch in (x for whole in batches for x in slices(whole, "text")):
            columns = zip(*map(count_text, batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], *(pa.array(x, pa.int64()) for x in columns)], names=["doc_id", "text_hash", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, text_hash long, " + ", ".join(f"{c} long" for c in COUNTS))


def features() -> dict[str, Column]:
    """What the rules may use: the counts, most of them per word."""
    per_word = lambda c: F.coalesce(F.col(c) / F.when(F.col("n_words") > 0, F.col("n_words")), F.lit(0.0))
    return {
        "word_length": per_word("word_chars"), "symbols_per_word": per_word("n_symbols"), "repeated_share": per_word("n_repeat_words"),
        "capitals_per_word": per_word("n_capitals"), "exclamations_per_word": per_word("n_exclamations"),
        "repeated_lines": F.coalesce(F.col("n_dup_lines") / F.when(F.col("n_lines") > 0, F.col("n_lines")), F.lit(0.0)),
        "words": F.col("n_words").cast("double"),
    }


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    hits = np.ones(len(next(iter(values.values()))), bool)
    for c in rule:
        hits &= values[c.feature] >= c.threshold if c.above else values[c.feature] <= c.threshold
    return hits


def _grow(values: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the condition of the highest information gain until no good document is covered."""
    rule: Rule = []
    rows = np.ones(len(poor), bool)
    while len(rule) < MAX_CONDITIONS and (rows & ~poor).any() and (rows & poor).any():
        p, n = (rows & poor).sum(), (rows & ~poor).sum()
        best, top = None, 0.0
        for name, x in values.items():
            cuts = np.unique(np.quantile(x[rows & poor], np.linspace(0, 1, 33)))
            for above in (True, False):
                for cut in cuts.tolist():
                    hit = rows & (x >= cut if above else x <= cut)
                    p1, n1 = (hit & poor).sum(), (hit & ~poor).sum()
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0.0
                    if gain > top + 1e-9:
                        best, top = Condition(name, above, cut), gain
        if best is None:
            break
        rule.append(best)
        rows &= _covers([best], values)
    return rule


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray) -> list[Rule]:
    """An ordered list of rules, each of which marks a document as poor."""
    rules: list[Rule] = []
    held = np.arange(len(poor)) % 3 == 0  # a third prunes the rules
    left = np.ones(len(poor), bool)
    while len(rules) < MAX_RULES and (left & poor & ~held).any():
        rule = _grow({k: v[left & ~held] for k, v in values.items()}, poor[left & ~held])
        own, truth = {k: v[left & held] for k, v in values.items()}, poor[left & held]
        best, top = [], -2.0
        for n in range(len(rule), 0, -1):
            hit = _covers(rule[:n], own)
            worth = ((hit & truth).sum() - (hit & ~truth).sum()) / max(1, hit.sum())
            if worth >= top:
                best, top = rule[:n], worth
        hit = _covers(best, own) if best else np.zeros(len(truth), bool)
        if (hit & truth).sum() < max(LEAST_COVERED, PRECISION * hit.sum()):
            break
        rules.append(best)
        left &= ~_covers(best, values)
    return rules


def as_expression(rules: list[Rule]) -> Column:
    """The number of the first rule that covers a row, from 1 on, or null."""
    known = features()
    result = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        tests = [known[c.feature] >= c.threshold if c.above else known[c.feature] <= c.threshold for c in rule]
        result = F.when(reduce(lambda a, b: a & b, tests), F.lit(i)).otherwise(result)
    return result


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: ``base_failed`` for those with
    under 50 words or with more than half of their words in repeated runs,
    ``rule`` (the learned rule that covers it, or null) and ``kept``.

    ``labels`` has doc_id and quality, 1 for good documents and 0 for poor ones;
    null labels are ignored.  At most SAMPLE_ROWS of them, picked by a hash, teach
    the rules.  Without poor or without good ones there are no rules, and all
    documents that pass the base test are kept.
    """
    counted = materialize(text_statistics(docs), "statistics")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", base)
    known = features()
    sample = (counted.filter(~F.col("base_failed")).join(labels.select("doc_id", "quality").filter("quality is not null").dropDuplicates(["doc_id"]), "doc_id")
              .select(*(x.alias(k) for k, x in known.items()), (F.col("quality") == 0).alias("poor"), F.xxhash64("doc_id").alias("pick"))
              .orderBy("pick", *known).limit(SAMPLE_ROWS).toPandas())
    rules = learn_rules({k: sample[k].to_numpy(float) for k in known}, sample["poor"].to_numpy(bool)) if len(sample) else []
    return counted.withColumn("rule", as_expression(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, each judged by its own text."""
    good = judge_documents(docs, labels).filter("kept").select(F.col("doc_id").alias("id"), "text_hash")
    return judged(docs, good, "left_semi").select("row.*")
