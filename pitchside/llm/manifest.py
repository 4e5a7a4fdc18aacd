"""A tamper-evident manifest of a table: a hash tree over its rows.

Every row is a leaf.  The rows of one source form a tree, in which each run of up
to three neighbours becomes one node, and the sources' roots form a tree above
them in the same way.  One root therefore stands for the whole table, and a row is
proved to belong to it by the few nodes beside its path.

Trees are cut into blocks of seven levels (up to 2187 leaves), so that no task holds
more.  A block keeps its nodes in van Emde Boas order: the tree is split at half its
height, the upper half comes first and each lower subtree follows in one piece, again
split the same way.  A path then touches few neighbouring stretches of memory at
any cache size, and every node's place follows from arithmetic.  The roots of all
blocks are the leaves of the next layer of blocks.
"""

from __future__ import annotations

import hashlib
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.ranking import rank_within
from pitchside.session import materialize, ship_python_code

FAN = 3
BLOCK_HEIGHT = 7
BLOCK_LEAVES = FAN**BLOCK_HEIGHT
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK = "tree string, block long, leaves long, root string, nodes binary"
PATH = "tree string, block long, path string"
PROOF = "doc_id long, tree string, leaf string, proof_sha256 string, folded_root string"


def node_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_hash(columns=COLUMNS) -> Column:
    """SHA-256 of the columns' values: each its length in bytes, ``:`` and itself, a null ``-``."""
    text = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def size_of(levels: int) -> int:
    """Nodes of a full tree."""
    return (FAN**levels - 1) // (FAN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` of one depth (the root's is 0) in a block of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    across = FAN ** (depth - upper)
    return size_of(upper) + index // across * size_of(levels - upper) + address(levels - upper, depth - upper, index % across)


def height_of(block: int, leaves: int) -> int:
    """Levels above the leaves.  Only a tree's single block ends below the full height."""
    height = 0
    while FAN**height < leaves:
        height += 1
    return BLOCK_HEIGHT if block else height


def build_block(block: int, digests: list[str]) -> bytes:
    """All nodes above and including ``digests``, 32 bytes each."""
    height = height_of(block, len(digests))
    nodes = np.zeros((size_of(height + 1), 32), np.uint8)
    for depth in range(height, -1, -1):
        places = address(height + 1, depth, np.arange(len(digests)))
        nodes[places] = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, 32)
        digests = [node_hash("".join(digests[i : i + FAN])) for i in range(0, len(digests), FAN)]
    return nodes.tobytes()


def read_block(block: int, leaves: int, nodes: bytes) -> list[list[str]]:
    """The digests of every level, from the leaves up to the one below the block's root."""
    height, levels = height_of(block, leaves), []
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    for depth in range(height, 0, -1):
        text = stored[address(height + 1, depth, np.arange(leaves))].tobytes().hex()
        levels.append([text[i : i + 64] for i in range(0, len(text), 64)])
        leaves = ceil(leaves / FAN)
    return levels


def siblings(levels: list[list[str]], index: int) -> list[tuple[str, str]]:
    """Per level, the digests before and after the node on the way from leaf ``index`` to the root."""
    steps = []
    for level in levels:
        first = index - index % FAN
        steps.append(("".join(level[first:index]), "".join(level[index + 1 : first + FAN])))
        index //= FAN
    return steps


def _layers(leaves: DataFrame) -> list[DataFrame]:
    """Blocks over leaves (tree, position, digest), then blocks over their roots, until
    every tree has one root."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        block, digests = table["position"][0].as_py() // BLOCK_LEAVES, table["digest"].to_pylist()
        nodes = build_block(block, digests)
        return pa.table({"tree": table["tree"][:1], "block": [block], "leaves": [len(digests)],
                         "root": [nodes[:32].hex()], "nodes": pa.array([nodes], pa.binary())})

    layers = []
    while True:
        group = leaves.groupBy("tree", F.floor(F.col("position") / BLOCK_LEAVES).alias("block"))
        layers.append(materialize(group.applyInArrow(build, BLOCK), "manifest-blocks"))
        if not (layers[-1].agg(F.max("block")).first()[0] or 0):
            return layers
        leaves = layers[-1].select("tree", F.col("block").alias("position"), F.col("root").alias("digest"))


def _child_paths(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The path to the very top for every leaf of ``blocks``, given that of each block."""

    def extend(batches):
        for batch in batches:
            for row in batch.to_pylist():
                levels = read_block(row["block"], row["leaves"], row["nodes"])
                first = row["block"] * BLOCK_LEAVES
                paths = [_write_path(siblings(levels, i)) + row["path"] for i in range(row["leaves"])]
                yield pa.RecordBatch.from_pydict({"tree": [row["tree"]] * len(paths), "block": range(first, first + len(paths)), "path": paths})

    return materialize(blocks.join(above, ["tree", "block"]).mapInArrow(extend, PATH), "manifest-paths")


def _write_path(steps) -> str:
    return "".join(f"{before},{after};" for before, after in steps)


def _read_path(path: str) -> list[tuple[str, ...]]:
    return [tuple(step.split(",")) for step in path.split(";")[:-1]]


def _leaves(rows: DataFrame) -> DataFrame:
    """Key and digest of every row.  ``tree`` puts a null source before all others."""
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    return rows.select(F.col("doc_id").cast("long"), tree.alias("tree"), row_hash().alias("leaf"))


def _with_copy(leaves: DataFrame) -> DataFrame:
    """Number rows that share source and doc_id, so that each has a key of its own."""
    return rank_within(leaves, ["tree", "doc_id"], [F.col("leaf")], "copy", "long")


def write_manifest(rows: DataFrame, folder: str) -> None:
    """Write the manifest of ``rows`` (doc_id, source, lang, n_chars, text) to the new
    folder ``folder``.

    ``leaves`` holds every row's place and digest, ``blocks`` the sources' trees and
    ``sources`` each source's root, the table's root and the path between them.  Rows
    of a source are in order of doc_id, nulls first, repeated ones in order of their
    digests.  Nulls are values of their own, other columns are ignored, and an empty
    table gives an empty manifest.
    """
    ship_python_code()
    # No source is small for sure, so rows are always numbered by many tasks.
    placed = rank_within(_with_copy(_leaves(rows)), ["tree"], [F.col("doc_id").asc_nulls_first(), F.col("leaf")], "position", "long", single_task_limit=0)
    placed.withColumn("position", F.col("position") - 1).write.parquet(f"{folder}/leaves")
    leaves = rows.sparkSession.read.parquet(f"{folder}/leaves")
    layers = _layers(leaves.select("tree", "position", F.col("leaf").alias("digest")))
    for number, blocks in enumerate(layers):
        blocks.write.parquet(f"{folder}/blocks/layer={number}")
    roots = layers[-1].select(F.lit("").alias("all"), "tree", F.col("root").alias("subroot"))
    roots = materialize(rank_within(roots, ["all"], [F.col("tree")], "position", "long").withColumn("position", F.col("position") - 1), "manifest-roots")
    above = _layers(roots.select(F.col("all").alias("tree"), "position", F.col("subroot").alias("digest")))
    paths = above[-1].select("tree", "block", F.lit("").alias("path"))
    for blocks in reversed(above):
        paths = _child_paths(blocks, paths)
    root = above[-1].select(F.col("tree").alias("all"), "root")
    (roots.join(root, "all").join(paths.select(F.col("block").alias("position"), "path"), "position")
     .select("tree", "subroot", "root", "path").write.parquet(f"{folder}/sources"))


def verify_rows(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Check the present ``rows`` against a manifest.

    One row per row of the manifest: doc_id, its recorded ``leaf``, ``subroot`` and
    ``root``, the SHA-256 of the proof (all siblings up to the root), ``folded_root``
    (the root that follows from the present row and that proof) and ``verified``
    (both roots are equal).  A row is found again by source and doc_id; rows that share
    both are compared in order of their digests.  One that is gone has a null
    ``folded_root`` and isn't verified; rows that the manifest doesn't know are left out.
    """
    ship_python_code()
    now = _with_copy(_leaves(rows)).select(
        F.col("tree").alias("t"), F.col("doc_id").alias("d"), F.col("copy").alias("c"), F.col("leaf").alias("now"))
    leaves = spark.read.parquet(f"{folder}/leaves")
    claims = leaves.join(now, (leaves["tree"] == now["t"]) & leaves["doc_id"].eqNullSafe(now["d"]) & (leaves["copy"] == now["c"]), "left")
    sources = spark.read.parquet(f"{folder}/sources")
    blocks = spark.read.parquet(f"{folder}/blocks")
    paths = sources.select("tree", F.lit(0).cast("long").alias("block"), "path")
    for layer in range(blocks.agg(F.max("layer")).first()[0] or 0, 0, -1):
        paths = _child_paths(blocks.filter(F.col("layer") == layer), paths)
    lowest = blocks.filter("layer = 0").join(paths, ["tree", "block"])

    def fold(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        levels, upper = read_block(block["block"], block["leaves"], block["nodes"]), _read_path(block["path"])
        proofs, roots = [], []
        for position, now in zip(rows["position"].to_pylist(), rows["now"].to_pylist()):
            steps = siblings(levels, position % BLOCK_LEAVES) + upper
            proofs.append(node_hash("".join(x + y for x, y in steps)))
            for before, after in steps if now else ():
                now = node_hash(before + now + after)
            roots.append(now)
        return pa.table({"doc_id": rows["doc_id"], "tree": rows["tree"], "leaf": rows["leaf"], "proof_sha256": proofs,
                         "folded_root": pa.array(roots, pa.string())})

    block = F.floor(F.col("position") / BLOCK_LEAVES)
    proved = (claims.select("doc_id", "tree", "position", "leaf", "now", block.alias("block")).groupBy("tree", "block")
              .cogroup(lowest.groupBy("tree", "block")).applyInArrow(fold, PROOF))
    return proved.join(sources.select("tree", "subroot", "root"), "tree").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
