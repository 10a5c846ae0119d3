"""Generic operators against brute-force versions on rows built here, odd rows included."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from shredlake.operators import checks as C
from shredlake.operators.graph import connected_components
from shredlake.operators.keys import assign_ids, new_rows, smallest_spelling
from shredlake.operators.similarity import near_duplicate_pairs
from shredlake.plans import words as W


def test_numbering_drops_copies_and_needs_no_join(spark):
    rows = spark.createDataFrame([(k % 50, None if k % 50 < 3 else str(k % 50), "text") for k in range(200)], "k long, name string, text string")
    got = assign_ids(rows, ["name", "k"], "id", start_after=6, num_partitions=5, copies=False)
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
    expected = sorted({(r["name"] is not None, r["name"] or "", r["k"]) for r in rows.collect()})
    assert [(r["k"], r["id"]) for r in got.orderBy("id").collect()] == [(k, 7 + at) for at, (_, _, k) in enumerate(expected)]
    assert assign_ids(rows.limit(0), ["k"], "id").collect() == []


def test_assign_ids_is_dense_ordered_and_continues_after_start(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, *range(50)]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, tie int")
    got = assign_ids(df, ["k", "tie"], "id", start_after=1000, num_partitions=7).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert sorted(r.id for r in got) == list(range(1001, 1001 + len(rows)))
    by_id = sorted(got, key=lambda r: r.id)
    assert [(r.k, r.tie) for r in by_id] == expected


def test_new_rows_and_smallest_spelling(spark):
    rows = spark.createDataFrame([("Ash ", 1), ("ash", 1), ("Birch", 2), (None, 3)], "region string, n int")
    target = spark.createDataFrame([("ASH", 1)], "region string, n int")
    fresh = new_rows(rows, target, [(F.lower(F.rtrim(rows.region)), F.lower(F.rtrim(target.region))), (rows.n, target.n)])
    assert sorted((tuple(r) for r in fresh.collect()), key=str) == sorted([("Birch", 2), (None, 3)], key=str)
    one = smallest_spelling(rows.where(F.col("region").isNotNull()), ["region"], ["region"]).collect()
    assert sorted(r.region for r in one) == ["Ash ", "Birch"]


def test_checks_follow_sql_null_rules(spark):
    df = spark.createDataFrame(
        [(1, "a", 10, "x"), (2, "A ", 10, None), (3, None, None, "y" * 41), (4, None, 20, "z")],
        "id int, code string, parent int, text string",
    )
    parents = spark.createDataFrame([(10,)], "pid int")
    assert [r.id for r in C.check_not_null(df, "code").orderBy("id").collect()] == [3, 4]
    dupes = C.check_unique(df, ["code"], text_columns=["code"]).collect()
    # NULL keys count as equal, and text keys ignore case and trailing spaces.
    assert sorted(r.occurrences for r in dupes) == [2, 2]
    assert [r.id for r in C.check_foreign_key(df, parents, "parent", "pid").collect()] == [4]
    assert [r.id for r in C.check_condition(df, F.col("parent") < 15).collect()] == [4]
    assert [r.id for r in C.check_width(df, "text", 40).collect()] == [3]


def _union_find(nodes, memberships):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, g in memberships:
        if g is None:
            continue
        if g in first:
            a, b = find(n), find(first[g])
            parent[max(a, b)] = min(a, b)
        else:
            first[g] = n
    comps = {n: find(n) for n in nodes}
    return {n: min(m for m in nodes if comps[m] == comps[n]) for n in nodes}


def test_connected_components_with_a_hot_group(spark):
    rng = random.Random(11)
    nodes = list(range(300))
    memberships = [(n, f"g{rng.randrange(200)}") for n in nodes for _ in range(rng.randrange(0, 2))]
    # One group holds a third of all nodes; chains link some groups through shared nodes.
    memberships += [(n, "hot") for n in nodes[:100]]
    memberships += [(n, None) for n in nodes[250:260]]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node int"),
        spark.createDataFrame(memberships, "node int, group string"),
    ).collect()
    expected = _union_find(nodes, memberships)
    assert {r.node: r.component for r in got} == expected
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r.size == sizes[r.component] for r in got)


def _shingles(text):
    words = text.lower().split()
    if len(words) < 3:
        return {" ".join(words)}
    return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}


def test_connected_components_never_broadcast_people(spark):
    lived = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "node int, group string")
    found = connected_components(lived.select("node"), lived)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_pairs_within_allowed_error(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(60):
        words = [rng.choice(vocab) for _ in range(rng.randrange(2, 40))]
        texts.append((len(texts), " ".join(words)))
        if i % 3 == 0 and len(words) > 10:
            edited = list(words)
            edited[rng.randrange(len(edited))] = rng.choice(vocab)
            texts.append((len(texts), "  ".join(edited).upper()))
    texts.append((len(texts), ""))
    df = spark.createDataFrame(texts, "id long, text string")
    got = {(r.id_a, r.id_b) for r in near_duplicate_pairs(df, "id", "text", threshold=0.7).collect()}
    sets = {i: _shingles(t) for i, t in texts}
    for a, b in combinations(sorted(sets), 2):
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b]) if sets[a] | sets[b] else 0.0
        if sim >= 0.8:
            assert (a, b) in got
        if sim < 0.6:
            assert (a, b) not in got
    assert any(True for _ in got)


def test_export_then_shred_gives_back_the_table(spark):
    rows = [("Ash", 1, "one"), ("Ash", 2, ""), ("Birch ", 1, "ﬁve, 'n' ünï"), ("Birch ", 3, None), ("Cedar", 7, "x" * 45)]
    words = spark.createDataFrame(rows, "region string, number int, word string")
    back = W.shred_export(W.export_regions(words)).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_pivot_fills_missing_cells(spark):
    words = spark.createDataFrame(
        [("Ash", 1, "one"), ("ash ", 1, "uno"), ("Birch", 2, "two"), ("Elm", 3, "three")], "region string, number int, word string"
    )
    got = {r.number: r.asDict() for r in W.pivot_words(words, ["Ash", "Birch", "Cedar"]).collect()}
    assert got[1] == {"number": 1, "Ash": "uno", "Birch": "", "Cedar": ""}
    assert got[2] == {"number": 2, "Ash": "", "Birch": "two", "Cedar": ""}
    assert got[3] == {"number": 3, "Ash": "", "Birch": "", "Cedar": ""}
