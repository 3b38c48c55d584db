"""The manifest against trees built by hand in one process."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pitchline.llm.merkle_manifest import folded_root, merkle_manifest, proof_digest, row_digest


def h(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str], arity: int):
    """The root, and for each leaf its siblings level by level."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            first = k - k % arity
            proofs[leaf].append("".join(x for j, x in enumerate(nodes[first : first + arity]) if j != k % arity))
            at[leaf] = k // arity
        nodes = [h(*nodes[j : j + arity]) for j in range(0, len(nodes), arity)]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3])
def test_equals_trees_built_by_hand(spark, arity):
    rows = [(i, "é" * (i % 5), "en" if i % 3 else "de") for i in range(41)] + [(None, None, None), (7, "again", "en"), (7, "again", "en"), (90, "one", "fr"), (91, "", "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, lang string, tree string")
    found = merkle_manifest(docs, row_digest(F.col("doc_id"), F.col("text")), keep=["text"], arity=arity)
    wrong = F.when(F.col("doc_id") == 5, row_digest(F.col("doc_id"), F.lit("other"))).otherwise(F.col("leaf"))
    seen = found.select(
        "doc_id", "text", *(F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")), F.lower(F.hex(proof_digest(F.col("path")))).alias("proof"),
        (folded_root(wrong, F.col("path")) == F.col("root")).alias("verified"),
    ).collect()
    groups: dict = {}
    for i, text, lang in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf_of(i, text)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf for _, _, leaf in sorted(groups[name])], arity) for name in names]
    root, above = tree([subroot for subroot, _ in trees], arity)
    expected = []
    for name, (subroot, proofs), rest in zip(names, trees, above):
        expected += [(leaf, subroot, root, h(*proof, *rest)) for (_, _, leaf), proof in zip(sorted(groups[name]), proofs)]
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in seen) == sorted(expected)
    assert [r.doc_id for r in seen if not r.verified] == [5]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    row = merkle_manifest(docs, row_digest(F.col("doc_id"))).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert merkle_manifest(docs.filter("false"), row_digest(F.col("doc_id"))).count() == 0
