"""The dataset manifest against a plain-Python tree."""

from __future__ import annotations

import hashlib

import pytest

from curio.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold(nodes: list[str], paths: list[list[int]], siblings: dict[int, list[str]]) -> str:
    """The root of the nodes; paths[k] lists the leaves below node k, whose siblings are collected."""
    while len(nodes) > 1:
        above, below = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for k in range(len(run)):
                for leaf in paths[start + k]:
                    siblings[leaf] += run[:k] + run[k + 1 :]
            above.append(digest(*run))
            below.append(sum(paths[start : start + 16], []))
        nodes, paths = above, below
    return nodes[0]


def expected(rows: list[tuple]) -> dict[int, tuple]:
    """(leaf, subroot, root, proof) of each row number."""
    leaves = {}
    for i, row in enumerate(rows):
        leaves[i] = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    siblings, subroots, members = {i: [] for i in leaves}, [], []
    for source in sources:
        order = sorted((i for i in leaves if rows[i][1] == source), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaves[i]))
        subroots.append(fold([leaves[i] for i in order], [[i] for i in order], siblings))
        members.append(order)
    root = fold(subroots, members, siblings)
    return {i: (leaves[i], subroots[k], root, digest(*siblings[i])) for k, order in enumerate(members) for i in order}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Sources of many sizes, with null and empty values and extra columns."""
    sizes = {None: 18, "": 1, "a": 16, "b": 17, "é": 257, "Z": 2, "big": 700} | {f"s{k}": 1 for k in range(12)}
    found = [(None, "a", None, None, None, "x", "y")]
    for source, size in sizes.items():
        for k in range(size):
            found.append((7 * len(found) % 1000003, source, None if k % 3 else "en", k or None, None if k % 5 == 1 else f"Text é {k}" * (k % 4), "x", "y"))
    return found


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_manifest_matches_a_plain_tree(spark, rows, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 16**levels)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, root string, tree string")
    leaves = docs.select("*", manifest.leaf_digest().alias("leaf"), manifest.leaf_digest("doc_id", "source", "lang", "n_chars", docs.text.substr(1, 9)).alias("received"))
    found = {r.doc_id: r for r in manifest.verify(leaves).collect()}
    assert len(found) == len(rows)
    for i, (leaf, subroot, root, proof) in expected(rows).items():
        r = found[rows[i][0]]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, proof)
        assert r.verified == (len(rows[i][4] or "") <= 9)
    assert manifest.build_manifest(leaves).columns == ["doc_id", "source", "lang", "n_chars", "text", "tree", "leaf", "received", "subroot", "root", "witness"]


def test_one_leaf_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, source string, leaf string, received string"
    one = manifest.verify(spark.createDataFrame([(1, None, "ab", "ac")], schema)).first()
    assert (one.root, one.subroot, one.folded_root, one.verified, one.proof_sha256) == ("ab", "ab", "ac", False, digest())
    twice = manifest.verify(spark.createDataFrame([(1, "s", "ab", "ab")] * 2, schema)).collect()
    assert [r.verified for r in twice] == [True, True] and twice[0].root == digest("ab", "ab")
    assert manifest.verify(spark.createDataFrame([], schema)).collect() == []
