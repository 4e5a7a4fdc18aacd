"""Packing documents into as few fixed-size token sequences as possible.

The lengths of all pieces form a histogram with at most one bar per length, so
the plan is made from that alone, whatever the size of the corpus: a linear
program over configurations (sets of lengths that fit one sequence together)
is solved by multiplicative weights, whose pricing step is a knapsack, and then
rounded to whole sequences.  Pieces find their place by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.encoding import encoder, slices
from pitchside.session import materialize, ship_python_code

PIECE = "doc_id long, piece int, start long, length int, ids_crc32 long, ids binary, part int, place long"
#: Greatest share of any length's pieces that one round of the program covers.
STEP = 0.05
#: Rounds after which the program stops at the latest; rounding covers the rest.
ROUNDS = 60
#: Configurations are used if their price is within this share of the best.
SLACK = 0.05


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of each whole text with ``end_id`` appended, cut every
    ``capacity`` ids.  ``place`` numbers the pieces of one length in one ``part``."""
    ship_python_code()

    def cut(batches):
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        end, width, seen = np.array([end_id], encode.dtype).tobytes(), encode.dtype.itemsize, [0] * (capacity + 1)
        for batch in (x for whole in batches for x in slices(whole, "text", 4_000_000)):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode.encode(batch["text"])):
                ids = np.frombuffer(ids + end, encode.dtype).astype("<u4").tobytes()
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    size = len(own) // 4
                    rows.append((doc_id, piece, at // 4, size, zlib.crc32(own), own, part, seen[size]))
                    seen[size] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                                             names=[x.split()[0] for x in PIECE.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE)


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to ``capacity`` the best total price of pieces that fit
    it, and the length (by place in ``lengths``) to put there first, or -1."""
    best, first = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        if n := fitting[room]:
            worth = best[room - lengths[:n]] + prices[:n]
            top = worth.argmax()
            best[room], first[room] = worth[top], top
    return best, first


def solve_program(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (a row each: how many pieces of every length) and how many
    sequences of each cover the pieces, in fractions."""
    covered = np.zeros(len(lengths))
    found: dict[bytes, float] = {}
    for _ in range(ROUNDS):
        prices = np.exp(-(covered - covered.min()) / STEP) / counts
        best, first = _knapsack(lengths, prices, capacity)
        value = prices + best[capacity - lengths]
        used = np.flatnonzero(value >= (1 - SLACK) * value.max())
        columns = np.zeros((len(used), len(lengths)), np.int16)
        rows, room = np.arange(len(used)), capacity - lengths[used]
        columns[rows, used] += 1
        while len(rows := rows[first[room[rows]] >= 0]):
            chosen = first[room[rows]]
            columns[rows, chosen] += 1
            room[rows] -= lengths[chosen]
        columns = np.unique(columns, axis=0)
        share = columns.sum(axis=0, dtype=np.int64) / counts
        amount = STEP / share.max()
        covered += amount * share
        for column in columns:
            found[column.tobytes()] = found.get(column.tobytes(), 0) + amount
        if covered.min() >= 1:
            break
    columns = np.frombuffer(b"".join(found), np.int16).reshape(len(found), len(lengths))
    return columns, np.fromiter(found.values(), float)


def plan_sequences(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Runs of sequences: ``copies`` sequences from ``sequence`` on each hold
    ``count`` pieces of ``length`` from ``offset`` on, those of rank ``rank``,
    ``rank + 1`` and so on.

    Rounding takes each configuration a whole number of times, as far as pieces
    are left.  The rest are packed best fit first: the longest left, then again
    and again the longest that fits.
    """
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[x] for x in lengths.tolist()], np.int64)
    left, rank, sequence, runs = counts.copy(), np.zeros_like(counts), 0, []

    def place(chosen: np.ndarray, amounts: np.ndarray, copies: int) -> None:
        nonlocal sequence
        offset = 0
        for i, n in zip(chosen[::-1].tolist(), amounts[::-1].tolist()):
            runs.append((int(lengths[i]), int(rank[i]), n, copies, sequence, offset))
            offset += n * int(lengths[i])
            rank[i] += n * copies
            left[i] -= n * copies
        sequence += copies

    if len(lengths):
        columns, amounts = solve_program(lengths, counts, capacity)
        full = columns.astype(np.int64) @ lengths
        for i in np.lexsort((-amounts, -full)):
            chosen = np.flatnonzero(columns[i])
            copies = min(int(amounts[i] + 1e-9), int((left[chosen] // columns[i, chosen]).min()))
            if copies:
                place(chosen, columns[i, chosen].astype(np.int64), copies)
    while left.any():
        room, own = capacity, {}
        while True:
            fits = np.flatnonzero((left > 0) & (lengths <= room))
            fits = [i for i in fits[::-1][:len(own) + 1] if left[i] > own.get(i, 0)]
            if not fits:
                break
            own[fits[0]] = own.get(fits[0], 0) + min(room // int(lengths[fits[0]]), int(left[fits[0]]) - own.get(fits[0], 0))
            room = capacity - sum(int(lengths[i]) * n for i, n in own.items())
        chosen = np.array(sorted(own))
        amounts = np.array([own[i] for i in chosen.tolist()])
        place(chosen, amounts, int((left[chosen] // amounts).min()))
    return pd.DataFrame(runs, columns=["length", "rank", "count", "copies", "sequence", "offset"])


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` without their ids, with ``sequence_id`` and ``offset``.

    ``pieces`` is a stored table of ``cut_pieces``.  The histogram, one number per
    length, is all that reaches the driver.  Ranks come from counts per part and
    length, so no task holds all pieces of a frequent length.
    """
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity).sort_values(["length", "rank"])
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    keys, columns = _run_keys(plan["length"], plan["rank"]), {c: plan[c].to_numpy() for c in plan}

    def place(batches):
        for pdf in batches:
            run = np.searchsorted(keys, _run_keys(pdf["length"], pdf["rank"]), side="right") - 1
            within = pdf["rank"].to_numpy() - columns["rank"][run]
            count = columns["count"][run]
            pdf["sequence_id"] = columns["sequence"][run] + within // count
            pdf["offset"] = columns["offset"][run] + within % count * pdf["length"]
            yield pdf.drop(columns="rank")

    ship_python_code()
    rows = (pieces.join(base, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", "part", "place", (F.col("base") + F.col("place")).alias("rank")))
    return rows.mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long, sequence_id long, offset long")


def _run_keys(length: pd.Series, rank: pd.Series) -> np.ndarray:
    return length.to_numpy(np.int64) << 48 | rank.to_numpy(np.int64)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """(pieces with their ids, the place of each piece).

    A null text is an empty one and gives a piece with the end id alone.  Repeated
    rows and null doc_ids are packed like any other row, other columns are ignored,
    and an empty table gives no pieces.  Only documents longer than ``capacity``
    are cut.
    """
    pieces = materialize(cut_pieces(docs, tokenizer, capacity, end_id), "pieces")
    return pieces, place_pieces(pieces, capacity)


def build_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The sequences: sequence_id, doc_ids, offsets and ids (little-endian
    unsigned 32-bit) of their pieces in order.  A sequence has ``capacity`` ids at
    most, which bounds each group."""
    whole = placed.select("part", "length", "place", "sequence_id", "offset").join(
        pieces.select("part", "length", "place", "doc_id", "ids"), ["part", "length", "place"])
    held = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (whole.groupBy("sequence_id").agg(held.alias("held"))
            .select("sequence_id", F.col("held.doc_id").alias("doc_ids"), F.col("held.offset").alias("offsets"),
                    F.aggregate("held.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("ids")))
