"""Manifests against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shredlake.llm.merkle_manifest import build_manifest, fold_rows, row_digest

SCHEMA = "doc_id long, source string, leaf string, presented string, tree long, size string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][k : k + 16])) for k in range(0, len(found[-1]), 16)])
    return found


def siblings(tree, k):
    for level in tree[:-1]:
        run = level[k - k % 16 : k - k % 16 + 16]
        yield run[: k % 16], run[k % 16 + 1 :]
        k //= 16


def expected(rows):
    groups = {}
    for doc_id, source, leaf, presented in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id, leaf, presented))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([r[2] for r in sorted(groups[s])]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    for at, s in enumerate(names):
        for k, (_, doc_id, leaf, node) in enumerate(sorted(groups[s])):
            beside = [*siblings(trees[s], k), *siblings(top, at)]
            for left, right in beside:
                node = digest("".join([*left, node, *right]))
            proof = digest("".join("".join(left + right) for left, right in beside))
            yield doc_id, leaf, trees[s][-1][0], top[-1][0], proof, node, node == top[-1][0]


def made_rows(sizes):
    rows = []
    for source, size in sizes.items():
        for k in range(size):
            leaf = digest(f"{source} {k}")
            # Made up for the test: every seventh row was altered after its digest was taken.
            rows.append((k * 3 % 10_007, source, leaf, digest(leaf) if k % 7 == 0 else leaf))
    return rows


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, None: 3, "": 1, "é": 2, "Z": 256}, {"big": 4_097, "full": 4_096, **{f"s{k}": 1 for k in range(20)}}])
def test_equals_plain_trees(spark, sizes):
    rows = made_rows(sizes)
    table = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in fold_rows(build_manifest(table, presented_col="presented")).collect()]
    assert sorted(got) == sorted(expected(rows))


def test_repeated_rows_and_missing_ids(spark):
    leaf = digest("same")
    rows = [(None, "a", leaf, leaf), (None, "a", leaf, leaf), (4, "a", leaf, leaf), (4, "a", digest("other"), digest("other"))]
    manifest = build_manifest(spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA))
    got = fold_rows(manifest).collect()
    assert len(got) == 4 and all(r["verified"] for r in got)
    assert manifest.root() == manifest.subroots().first()["digest"] == digest("".join([leaf, leaf, *sorted([leaf, digest("other")])]))


def test_empty_table(spark):
    manifest = build_manifest(spark.createDataFrame([], SCHEMA))
    assert manifest.root() is None
    assert fold_rows(manifest).count() == 0


def test_digest_keeps_values_apart(spark):
    rows = spark.createDataFrame([("a", "bc", 5), ("ab", "c", 5), (None, "é", None)], "x string, y string, z long")
    got = [r[0] for r in rows.select(row_digest(F.col("x"), F.col("y"), F.col("z"))).collect()]
    assert got == [digest("1:a2:bc1:5"), digest("2:ab1:c1:5"), digest("-2:é-")]
