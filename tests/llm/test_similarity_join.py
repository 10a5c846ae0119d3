"""Groups of similar documents against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np

from shredlake.llm.similarity_join import _differing_bits, _met_entries, _wide_sketch, similar_documents

SCHEMA = "doc_id long, text string, id long, shingle long"


def expected(rows, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and label[a] < label[b] and 100 * len(x & y) >= percent * len(x | y):
                    label[b], changed = label[a], True
    return {k: (len(s), label[k]) for k, s in sets.items()}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "Two words"), (5, "two  WORDS"), (6, "one"), (7, "É b c d"), (8, "é b c d")]
    for k in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 40, 120]))]
        for _ in range(rng.choice([1, 2, 30])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((100 + len(rows), " ".join(text)))
    rows.append((999, "long " * 70_000 + "end"))
    # Columns with the names of the operator's own ones mustn't matter.
    table = spark.createDataFrame([(a, b, 0, 0) for a, b in rows], SCHEMA).repartition(5)
    for size, percent in ((4, 85), (5, 80)):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(table, shingle_words=size, percent=percent).collect()}
        assert got == expected(rows, size, percent)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_keeps_only_entries_that_can_pair(spark):
    # (id, n, shingle, at): of two documents close in size, the shorter needs the shingle in its brief part.
    rows = [(1, 100, 7, 0), (2, 40, 7, 0), (3, 100, 8, 0), (4, 110, 8, 15), (5, 100, 9, 15), (6, 110, 9, 0), (7, 50, 9, 0)]
    entries = spark.createDataFrame([(i, n, 10, 99, 20, at, s) for i, n, s, at in rows], "id long, n long, brief int, rare int, full int, at int, shingle long")
    assert {(r["id"], r["docs"]) for r in _met_entries(entries, 85).collect()} == {(3, 2), (4, 2)}


def test_wide_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size, other in ((1, 2), (60, 70), (900, 1100), (1000, 3)):
        values = rng.integers(0, 1 << 63, size + other, dtype=np.uint64)
        a, b = values[:size], values[size // 2 : size // 2 + other]
        differing = _differing_bits(_wide_sketch(a), _wide_sketch(b))
        assert differing <= len(np.setxor1d(a, b))
        assert _differing_bits(_wide_sketch(a), _wide_sketch(a)) == 0
