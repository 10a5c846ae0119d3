"""Vector search against all products; benchmark passages against comparing every window."""

from __future__ import annotations

import random

import numpy as np

from shredlake.llm.decontamination import find_passages
from shredlake.llm.vector_search import nearest_vectors


def test_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[100:400] = x[100]  # many equal vectors
    rows = [(k, v.tolist(), "x") for k, v in enumerate(x)]
    rows += [(5001, None, "x"), (5002, [], "x"), (5003, [0.0] * 16, "x"), (5004, [None] + [1.0] * 15, "x"), (5005, [float("inf")] * 16, "x"), (5006, [1.0] * 3, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, list string")
    got: dict[int, list] = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), list_size=50).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    x = x.astype(float)
    hits = 0
    for q in range(0, 1500, 20):
        score = (x * x[q]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(1500), -score)) if k != q][:20]
        assert len(got[q]) == 20
        assert got[q] == sorted(got[q], key=lambda r: (-r[1], r[0]))
        assert np.allclose([s for _, s in got[q]], [score[k] for k, _ in got[q]])
        hits += len({k for k, _ in got[q]} & set(best))
    assert set(got) == set(range(0, 1500, 20))
    assert hits >= 0.9 * 20 * len(got)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>, list string")
    assert nearest_vectors(few, few).count() == 6
    assert nearest_vectors(few.limit(0), few).count() == 0


def test_isolated_groups_find_as_many_as_others(spark):
    rng = np.random.default_rng(1)
    dense = np.repeat(rng.normal(size=(8, 16)), 200, axis=0)
    groups = np.repeat(rng.normal(size=(40, 16)), 10, axis=0)
    x = np.vstack((dense, groups))
    x += rng.normal(size=x.shape) * np.where(np.arange(len(x)) < len(dense), 0.1, 0.001)[:, None]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where(f"vec_id >= {len(dense)}"), list_size=20).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [20] * len(groups)


def test_passages(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate((5, 12, 30, 60))] + [(10, "a b"), (11, None), (12, "")]
    prose = lambda n: " ".join(word() for _ in range(n))
    altered = items[3][1].split()
    altered[0] = "changed"
    broken = items[2][1].split()
    broken[5] = broken[12] = broken[20] = "changed"
    docs = [
        (1, items[0][1]), (2, f"{prose(50)} {items[1][1].upper()}, {prose(9)}"), (3, f"{prose(5)}\n{items[2][1]} {items[2][1]}"), (4, f"{prose(200)} {' '.join(altered)}"),
        (5, " ".join(broken)), (6, prose(300)), (7, None), (8, ""), (9, "b a"), (10, f"{items[0][1]} {prose(20_000)} {items[3][1]}"),
    ]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    rows = {(r["doc_id"], r["item_id"]): r for r in found.collect()}
    assert set(rows) == {(1, 0), (2, 1), (3, 2), (4, 3), (10, 0), (10, 3)}
    assert (rows[2, 1]["start_word"], rows[2, 1]["n_words"], rows[2, 1]["similarity"]) == (50, 12, 1.0)
    assert rows[3, 2]["start_word"] == 5
    assert abs(rows[4, 3]["similarity"] - 55 / 57) < 1e-9


def test_ties_go_to_smaller_ids(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 2, size=(3000, 12)).astype(float)  # few different products, so most tie
    x[:, 0] = 1
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_vectors(table, table.where("vec_id % 100 = 0"), list_size=3000).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == {q: [int(k) for k in np.lexsort((np.arange(3000), -(x @ x[q]))) if k != q][:20] for q in range(0, 3000, 100)}


def test_passages_of_short_items_and_repeated_ids(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    items = [(1, "zygote"), (2, "Quick, zebra!"), (3, prose(20)), (4, prose(20)), (None, prose(9))]
    docs = [(1, f"{prose(9)} quick zebra {prose(9)}"), (1, f"{prose(30)} {items[2][1]}"), (1, f"{prose(3)} {items[3][1]}"), (2, "zebra quick"), (3, "a zygote, a zygote"), (None, items[2][1])]
    tables = [spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    assert {tuple(r)[:4] for r in find_passages(*tables).collect()} == {(1, 2, 9, 2), (1, 3, 30, 20), (1, 4, 3, 20), (3, 1, 1, 1)}
    assert find_passages(tables[0].limit(0), tables[1]).count() == find_passages(tables[0], tables[1].limit(0)).count() == 0
