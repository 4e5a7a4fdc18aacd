"""Hard negatives for contrastive training: rows of another label that score close to,
but clearly below, an anchor's positives.

Every vector is rotated at random and written down as the signs of its components, a
one-bit code.  What the code leaves over is rotated again and coded in the same way, a few
times.  With each code its alignment, the inner product with what it stands for, is stored,
and at last the length of the rest.  An anchor's inner product with a row is then
estimated by counting common bits of the row's codes and the anchor's binary digits, and
by the Cauchy-Schwarz inequality the true one differs by no more than the lengths left over.
Only rows whose interval can reach the result are scored with the integer vectors, so
the result is exact.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.vectors import best, integer_vectors, matrix, scores
from pitchside.session import materialize, ship_python_code

CODED = "vec_id long, label long, anchor boolean, vector array<double>, codes array<long>, alignments array<double>, rest double"
#: Binary digits of an anchor's components.
DIGITS = 8
SCORED = "anchor_id long, positive_id long, vec_id long, score long"


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every run."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(width, width)))[0]


def one_bit_codes(vectors: np.ndarray, turn: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs (row, code, word), alignments (row, code) and the rests' lengths."""
    left, bits, alignments = vectors, [], []
    for _ in range(codes):
        left = left @ turn
        positive = left >= 0
        unit = np.where(positive, 1.0, -1.0) / np.sqrt(len(turn))
        alignments.append((left * unit).sum(axis=1))
        left = left - alignments[-1][:, None] * unit
        bits.append(pack(positive))
    return np.stack(bits, axis=1), np.stack(alignments, axis=1), np.linalg.norm(left, axis=1)


def pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Block:
    """Coded rows, and intervals for their inner products with an anchor."""

    def __init__(self, table: pa.Table, turn: np.ndarray):
        self.ids, self.labels, self.turn = table["vec_id"].to_numpy(), table["label"].to_numpy(), turn
        self.vectors, self.rest = matrix(table["vector"]), table["rest"].to_numpy()
        self.norms, self.alignments = np.linalg.norm(self.vectors, axis=1), matrix(table["alignments"]).T.copy()
        codes = matrix(table["codes"], np.int64).reshape(len(self.ids), len(self.alignments), -1)
        self.codes = codes.transpose(1, 2, 0).copy().view(np.uint64)
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)

    def interval(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of every row."""
        norm = np.linalg.norm(anchor)
        estimate = np.zeros(len(self.ids))
        margin = norm * self.rest + 1 + 1e-9 * norm * self.norms
        for codes, ones, alignments in zip(self.codes, self.ones, self.alignments):
            anchor = anchor @ self.turn
            low, step = anchor.min(), np.ptp(anchor) / (2**DIGITS - 1) or 1.0
            digits = np.rint((anchor - low) / step).astype(np.int64)
            planes = pack((digits >> np.arange(DIGITS)[:, None] & 1).astype(bool))
            common = np.zeros(len(self.ids), np.uint32)
            for plane in planes[::-1]:
                common += common
                for word, mask in zip(codes, plane):
                    common += np.bitwise_count(word & mask)
            # Sum over the positive signs, less that over the others.
            rounded = low + step * digits
            estimate += alignments * (2 * (low * ones + step * common) - rounded.sum()) / np.sqrt(len(anchor))
            margin += np.abs(alignments) * np.linalg.norm(anchor - rounded)
        return estimate - margin, estimate + margin


def best_between(block, anchor, rows, least, greatest, low, high, count) -> list[tuple[int, int]]:
    """Ids and exact scores of the ``count`` best ``rows`` that score from ``low`` to ``high``."""
    may = rows & (greatest >= low) & (least <= high)
    surely = least[may & (least >= low) & (greatest <= high)]
    if len(surely) >= count:
        may &= greatest >= np.partition(surely, len(surely) - count)[len(surely) - count]
    found, ids = scores(block.vectors[may], anchor), block.ids[may]
    within = (found >= low) & (found <= high)
    found, ids = found[within], ids[within]
    kept = best(found, ids, count)
    return list(zip(ids[kept].tolist(), found[kept].tolist()))


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    codes: int = 6, block_rows: int = 8192, block_anchors: int = 2048,
) -> DataFrame:
    """Hard negatives of every row where ``is_anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label that score
    highest with it.  For each, the ``negatives`` highest rows of other labels are
    returned whose score lies between ``low`` and ``high`` percent of the positive's:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.  Scores are
    inner products of integer vectors, ties go to the smaller id.  A positive that scores
    below zero has no such rows.

    Rows with a null label take no part; of several rows under one vec_id that with the
    smallest vector, then label, counts.  See ``integer_vectors`` for other odd rows.
    """
    ship_python_code()
    labelled = rows.select("vec_id", "embedding", F.col("label").cast("long").alias("label")).filter("label is not null")
    vectors = materialize(integer_vectors(labelled, "label").withColumn("anchor", F.coalesce(is_anchor, F.lit(False))), "vectors")
    total, anchors, width = vectors.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    parts, groups, turn = ceil(total / block_rows) or 1, ceil(anchors / block_anchors) or 1, rotation(width or 1)

    def encode(batches):
        for batch in batches:
            if len(batch) and width:
                bits, alignments, rest = one_bit_codes(matrix(batch["vector"]), turn, codes)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], batch["anchor"], batch["vector"], pa.array(list(bits.view(np.int64).reshape(len(batch), -1))),
                     pa.array(list(alignments)), pa.array(rest)],
                    names=["vec_id", "label", "anchor", "vector", "codes", "alignments", "rest"])

    coded = materialize(vectors.select("vec_id", "label", "anchor", "vector").mapInArrow(encode, CODED), "vector-codes")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int").alias("group")
    # Every anchor meets every row, a block of either at a time.
    blocks = coded.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")).groupBy("part", "group")

    def meet(visitors: DataFrame, find) -> DataFrame:
        def run(held: pa.Table, guests: pa.Table) -> pa.Table:
            found = find(held, guests) if len(held) and len(guests) else []
            return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 4,
                                        names=["anchor_id", "positive_id", "vec_id", "score"])

        visits = visitors.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), group)
        return blocks.cogroup(visits.groupBy("part", "group")).applyInArrow(run, SCORED)

    def find_positives(held, guests):
        result = []
        for label in guests["label"].unique():
            of_label, alike = held.filter(pc.equal(held["label"], label)), guests.filter(pc.equal(guests["label"], label))
            if len(of_label):
                block = Block(of_label, turn)
                for anchor, vector in zip(alike["vec_id"].to_pylist(), matrix(alike["vector"])):
                    found = best_between(block, vector, block.ids != anchor, *block.interval(vector), -np.inf, np.inf, positives)
                    result += [(anchor, None, *row) for row in found]
        return result

    def find_negatives(held, guests):
        block, result = Block(held, turn), []
        for anchor, vector in zip(guests.drop_columns("vector").to_pylist(), matrix(guests["vector"])):
            bounds, rows = block.interval(vector), block.labels != anchor["label"]
            for positive in anchor["positives"]:
                lowest, highest = -(-low * positive["score"] // 100), high * positive["score"] // 100
                found = best_between(block, vector, rows, *bounds, lowest, highest, negatives)
                result += [(anchor["vec_id"], positive["vec_id"], *row) for row in found]
        return result

    def ranked(found: DataFrame, key: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    # Renamed, so that Spark tells the anchors from the rows that they meet.
    chosen = coded.filter("anchor").select("vec_id", "label", "vector").toDF("vec_id", "label", "vector")
    near = materialize(ranked(meet(chosen, find_positives), ["anchor_id"], positives), "positives")
    # At most ``positives`` rows per anchor.
    sought = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    far = ranked(meet(chosen.join(sought, "vec_id"), find_negatives), ["anchor_id", "positive_id"], negatives)
    scored = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(scored, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
