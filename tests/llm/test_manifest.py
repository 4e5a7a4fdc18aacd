"""The manifest against a plain hash tree.  All rows are made up for the tests."""

import hashlib

import numpy as np
import pytest

from pitchside.llm import manifest
from pitchside.llm.manifest import address, size_of, verify_rows, write_manifest

ROWS = "doc_id long, text string, lang string, source string, n_chars long, tree string, leaf int, position int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(leaves):
    """The root, and every leaf's siblings level by level."""
    nodes, under, proofs = list(leaves), [[i] for i in range(len(leaves))], ["" for _ in leaves]
    while len(nodes) > 1:
        for at, members in enumerate(under):
            first = at - at % 3
            beside = "".join(nodes[i] for i in range(first, min(first + 3, len(nodes))) if i != at)
            for member in members:
                proofs[member] += beside
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        under = [sum(under[i : i + 3], []) for i in range(0, len(under), 3)]
    return nodes[0], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) of every row."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_source.setdefault(row[3], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([leaf(r) for r in by_source[name]]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    return sorted(((r[0], leaf(r), trees[name][0], root, digest(proof, upper)) for name, upper in zip(names, above)
                   for r, proof in zip(by_source[name], trees[name][1])), key=repr)


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], ROWS)


def many(n):
    sources = [None, "", "a", "Z", "é", "a-very-large-one", "a-very-large-one", "a-very-large-one"]
    return [(i, f"line {i}\nend" if i % 5 else None, "en", sources[i % 8 if i % 3 else 5], i) for i in range(n)]


def test_every_node_has_its_own_place():
    for levels in range(1, 9):
        places = [address(levels, depth, np.arange(3**depth)) for depth in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(size_of(levels)))


@pytest.mark.parametrize("height", [1, 7])
def test_like_a_plain_tree(spark, scratch, monkeypatch, height):
    # Low blocks give small tables several layers of them.
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", height)
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", 3**height)
    rows = many(70) + [(7, "again", None, "a", None), (None, None, None, None, None), (7, "again", None, "a", None)]
    write_manifest(table(spark, rows), f"{scratch}/m")
    got = verify_rows(spark, f"{scratch}/m", table(spark, rows)).collect()
    assert sorted((tuple(r[:5]) for r in got), key=repr) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_finds_changed_and_missing_rows(spark, scratch):
    rows = many(40)
    write_manifest(table(spark, rows), f"{scratch}/m")
    now = [(*r[:1], "changed", *r[2:]) if r[0] == 11 else r for r in rows if r[0] != 12]
    got = verify_rows(spark, f"{scratch}/m", table(spark, now + [(99, "new", "en", "a", 1)])).collect()
    assert len(got) == 40
    assert {r.doc_id for r in got if not r.verified} == {11, 12}
    assert [r.folded_root for r in got if r.doc_id == 12] == [None]


def test_lone_row_and_empty_table(spark, scratch):
    row = (1, "text", "en", "a", 4)
    write_manifest(table(spark, [row]), f"{scratch}/one")
    (got,) = verify_rows(spark, f"{scratch}/one", table(spark, [row])).collect()
    assert got.leaf == got.subroot == got.root == leaf(row) and got.proof_sha256 == digest("") and got.verified
    write_manifest(table(spark, []), f"{scratch}/none")
    assert verify_rows(spark, f"{scratch}/none", table(spark, [])).count() == 0
