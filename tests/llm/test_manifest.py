"""Manifests of rows made up for the tests, against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 8)
        for i, node in enumerate(nodes):
            run = nodes[i - i % 8:i - i % 8 + 8]
            for leaf in below[i]:
                proofs[leaf].append(("".join(run[:i % 8]), "".join(run[i % 8 + 1:])))
        below = [sum(below[i:i + 8], []) for i in starts]
        nodes = [digest(*nodes[i:i + 8]) for i in starts]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"b": 1}, {"b": 9}, {None: 3, "": 1, "é": 600, "z": 64}, {str(i): i % 3 + 1 for i in range(70)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(group, key, f"text {key // 2}", 0) for group, size in sizes.items() for key in range(size)]
    docs = spark.createDataFrame(rows, "group string, key long, text string, seq int").repartition(5)
    found = manifest.build_manifest(docs.withColumn("leaf", manifest.leaf_digest("group", "text")))
    found = found.withColumn("folded", manifest.folded_root("leaf", "proof")).collect()
    value = lambda x: "-" if x is None else f"{len(x.encode())}:{x}"
    groups = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = [plain_tree([digest(value(group), value(f"text {key // 2}")) for key in range(sizes[group])]) for group in groups]
    root, ways = plain_tree([subroot for subroot, _ in trees])
    assert len(found) == len(rows)
    for r in found:
        subroot, proofs = trees[groups.index(r.group)]
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)
        assert [tuple(x) for x in r.proof] == proofs[r.key] + ways[groups.index(r.group)]


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([("a", None, None), ("a", 1, "x"), ("a", 1, "x"), (None, 2, "")], "group string, key int, text string")
    found = manifest.build_manifest(docs.withColumn("leaf", manifest.leaf_digest("text")))
    changed = found.select("root", manifest.folded_root(manifest.digest(F.lit("other")), "proof").alias("folded"))
    assert found.count() == 4 and changed.where("root = folded").isEmpty()
    assert manifest.build_manifest(docs.limit(0).withColumn("leaf", F.lit(""))).count() == 0
