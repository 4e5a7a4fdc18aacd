"""Personal data in documents, and the words that give it away.

E-mail and IP addresses, payment card and phone numbers are found by their form.
Each such value is then a protected entity, and the words of the documents that mention
it are weighed by how much they reveal of it: their pointwise mutual information with the
entity over the whole corpus, as a share of the entity's own information content.  1
means that who knows the word knows the entity.  Words above a threshold are
generalised, those above a higher one removed, wherever they stand.

Evidence is counted by different texts, so that exact copies count once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.encoding import slices
from pitchside.llm.words import Words, hash_words
from pitchside.llm.rows import judged
from pitchside.session import materialize, ship_python_code

KINDS = ["email", "ip", "card", "phone"]
#: A word that reveals an entity, generalised or removed.
GENERAL, REMOVED = "hint", "clue"
#: Different texts in which a word must stand together with an entity.
LEAST_TEXTS = 3
#: Entities that are broadcast, at most (some 50 MB); beyond, Spark shuffles.
MAX_BROADCAST = 1_000_000
#: Shares of an entity's information from which a word is generalised or removed.
GENERALISE, REMOVE = 0.85, 0.95
#: Marks for candidate words that each task loads, whatever their number; words with
#: the same mark are told apart by a join.
MARK_BITS = 20

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# No backtracking can help these, so none is allowed: it would take long on long numbers.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
#: The middle of every IP address; a search for it skips from dot to dot.
IP_MIDDLE = re.compile(r"\.[0-9]++\.[0-9]++\.[0-9]")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")
SPANS = "array<struct<kind: string, start: int, end: int>>"


def _emails(text: str):
    """Left to right, a run of LOCAL characters and a domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        local = text[done:at]
        size = len(local) - len(local.rstrip(LOCAL))
        done = at + 1
        if domain and size:
            yield at - size, domain.end()
            done = domain.end()
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x - 9 if x > 9 else x for x in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind as in KINDS, then by start."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in IP.finditer(text) if IP_MIDDLE.search(text) else ():
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.sub("", m[0])) <= 15]
    return found


def _points(words: Words) -> np.ndarray:
    """Code points before each byte of the batch, and in all."""
    return np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])


def _within(words: Words, points: np.ndarray, spans: list[list[tuple]]) -> tuple[np.ndarray, list[tuple]]:
    """Marks the words inside any span; lists (text, span, first and last word in it)."""
    inside, places = np.zeros(len(words.hash), bool), []
    if any(spans):
        start, end = points[words.start], points[words.end]
        for text, own in enumerate(spans):
            base = points[words.first_byte[text]]
            for span in own:
                a, b = np.searchsorted(end, base + span[1], side="right"), np.searchsorted(start, base + span[2])
                inside[a:b] = True
                places.append((text, span, a, b))
    return inside, places


def revealing_texts(docs: DataFrame) -> DataFrame:
    """``text_hash``, ``entities`` and the other ``words``, all as hashes, of each
    different text that holds personal data."""
    ship_python_code()

    def scan(batches):
        for batch in (x for whole in batches for x in slices(whole, "text")):
            texts = [text or "" for text in batch["text"].to_pylist()]
            spans = [base_spans(text) for text in texts]
            some = [i for i, own in enumerate(spans) if own]
            if not some:
                continue
            texts, spans = [texts[i] for i in some], [spans[i] for i in some]
            words = hash_words(pa.array(texts, pa.string()))
            inside, _ = _within(words, _points(words), spans)
            edges = np.searchsorted(words.text, np.arange(len(texts) + 1))
            others = [np.unique(words.hash[a:b][~inside[a:b]]).view(np.int64) for a, b in zip(edges, edges[1:])]
            values = [{_entity(kind, text[start:end]) for kind, start, end in own} for text, own in zip(texts, spans)]
            entities = [np.unique(hash_words(pa.array(sorted(own))).hash).view(np.int64) for own in values]
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["text_hash"].take(pa.array(some)), pa.array(entities, lists), pa.array(others, lists)], names=["text_hash", "entities", "words"])

    rows = docs.select(F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "text_hash long, entities array<long>, words array<long>").dropDuplicates(["text_hash"])


def _entity(kind: str, value: str) -> str:
    """One word for a value, however it is written."""
    value = value.lower() if kind in ("email", "ip") else DIGITS.sub("", value)
    return kind + re.sub("[^0-9a-z]", "é", value)


def scan_documents(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """doc_id, ``text_hash``, ``spans`` of personal data and ``hits``, the words whose
    mark is set, with their places."""
    ship_python_code()
    hit_type = pa.list_(pa.struct([("word", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches):
        for batch in (x for whole in batches for x in slices(whole, "text")):
            spans = [base_spans(text or "") for text in batch["text"].to_pylist()]
            hits: list[list[dict]] = [[] for _ in spans]
            if marks.any():
                words = hash_words(batch["text"])
                found = np.flatnonzero(marks[(words.hash >> np.uint64(64 - MARK_BITS)).astype(np.int64)])
                if len(found):
                    points = _points(words)
                    inside, _ = _within(words, points, spans)
                    for i in found[~inside[found]].tolist():
                        text = words.text[i]
                        base = points[words.first_byte[text]]
                        hits[text].append({"word": words.hash[i].astype(np.int64), "start": points[words.start[i]] - base, "end": points[words.end[i]] - base})
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in spans]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(spans, span_type), pa.array(hits, hit_type)], names=["doc_id", "text_hash", "spans", "hits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, f"doc_id long, text_hash long, spans {SPANS}, hits array<struct<word: long, start: int, end: int>>")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, ``text_hash`` and ``spans`` (kind, start, end; code points, end
    exclusive) of every row of ``docs``, ordered by kind as in KINDS, clues and hints
    after them, then by start.

    Null and empty texts have none.  Repeated rows and null doc_ids stay, other columns
    are ignored.
    """
    texts = materialize(revealing_texts(docs), "revealing-texts")
    entities = texts.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity")).filter(F.col("n_entity") >= LEAST_TEXTS)
    entities = materialize(entities, "entities")
    if entities.count() <= MAX_BROADCAST:
        entities = F.broadcast(entities)
    together = texts.select("words", F.explode("entities").alias("entity")).join(entities, "entity").select("entity", "n_entity", F.explode("words").alias("word"))
    together = together.groupBy("entity", "n_entity", "word").agg(F.count("*").alias("n_both")).filter(F.col("n_both") >= LEAST_TEXTS)
    # A word has at least the texts it shares with any entity, which rules out common words.
    known = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n_word")).filter(F.col("n_word") >= LEAST_TEXTS)
    n = F.lit(float(max(2, docs.select(F.xxhash64("text")).distinct().count())))
    content = F.log(n / F.least("n_entity", n - 1))
    shared = F.log(F.col("n_both") * n / (F.col("n_word") * F.least("n_entity", n - 1)))
    together = together.join(known, "word").filter(shared / content >= GENERALISE).drop("n_word")
    together = materialize(together, "revealing")
    marks = np.zeros(1 << MARK_BITS, bool)
    mark = F.shiftrightunsigned("word", 64 - MARK_BITS).cast("int")
    marks[[r[0] for r in together.select(mark).distinct().collect()]] = True  # 2**MARK_BITS numbers at most

    scanned = materialize(scan_documents(docs, marks), "personal-data")
    hits = scanned.select("doc_id", "text_hash", F.explode("hits").alias("hit")).select("doc_id", "text_hash", "hit.*")
    often = hits.join(together.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count_distinct("text_hash").alias("n_word"))
    told = together.join(often, "word").groupBy("word").agg(F.max(shared / content).alias("told")).filter(F.col("told") >= GENERALISE)
    kind = F.when(F.col("told") >= REMOVE, REMOVED).otherwise(GENERAL)
    clues = (hits.join(told, "word").select("doc_id", "text_hash", F.struct(kind.alias("kind"), "start", "end").alias("span"))
             .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("span")).alias("clues")))
    same = F.col("x.doc_id").eqNullSafe(F.col("y.doc_id")) & (F.col("x.text_hash") == F.col("y.text_hash"))
    return scanned.alias("x").join(clues.alias("y"), same, "left").select(
        "x.doc_id", "x.text_hash", F.concat("x.spans", F.coalesce("y.clues", F.array().cast(SPANS))).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets, hints
    by ``[word]`` and clues by nothing.  All rows and columns stay."""
    ship_python_code()
    spans = find_personal_data(docs).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias("id"), "text_hash", "spans")

    @F.pandas_udf("string")
    def replace(texts, spans):
        return texts.combine(spans, lambda text, own: text if own is None else replace_spans(text, [(x["kind"], x["start"], x["end"]) for x in own]))

    clean = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(replace("row.text", "spans")).alias("text")
    return judged(docs, spans, "left").select(*[clean if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def replace_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Where spans overlap, the first one names the whole stretch."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= done:
            parts += [text[done:start], {GENERAL: "[word]", REMOVED: ""}.get(kind, f"[{kind}]")]
        done = max(done, end)
    return "".join([*parts, text[done:]])
