"""Fingerprint links against comparing every pair."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from shredlake.llm.near_fingerprints import linked_fingerprints, near_copies


def components(values, radius):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if label[a] < label[b] and ((a ^ b) & (1 << 64) - 1).bit_count() <= radius:
                    label[b], changed = label[a], True
    return label


def groups(label):
    found = {}
    for value, name in label.items():
        found.setdefault(name, set()).add(value)
    return sorted(map(sorted, found.values()))


@pytest.mark.parametrize("radius, compared", [(2, 4096), (3, 4096), (3, 2)])
def test_links_equal_comparing_all_pairs(spark, radius, compared):
    rng = random.Random(radius)
    values = {0, -1, 1}
    for _ in range(40):
        value = rng.getrandbits(64) - (1 << 63)
        for _ in range(rng.choice([1, 3, 8])):
            values.add(value)
            # Steps of 1 to 5 bits: some are links, some just aren't.
            for bit in rng.sample(range(63), rng.randint(1, 5)):
                value ^= 1 << bit
    values = sorted(values)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(5)
    got = {r["fingerprint"]: r["component"] for r in linked_fingerprints(table, radius, compared).collect()}
    assert groups(got) == groups(components(values, radius))


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[k : k + width]), 42) for k in range(len(words) - width + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one two"), (6, "ONE  two\x0bthree"), (7, "É é\xa0x"), (8, "a b c a b c a b c"), (None, "one two three"), (9, "one"), (9, "two")]
    for k in range(10):
        base = [rng.choice(words) for _ in range(400)]
        for _ in range(6):
            base[rng.randrange(400)] = rng.choice(words)
            rows.append((100 + len(rows), " ".join(base)))
    rows.append((999, "long " * 70_000 + "end"))
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, id long, component long").repartition(4)
    prints = {text: expected_fingerprint(text) for _, text in rows}
    label = components(sorted(set(prints.values())), 3)
    smallest = {}
    for doc_id, text in rows:
        if doc_id is not None:
            name = label[prints[text]]
            smallest[name] = min(smallest.get(name, doc_id), doc_id)
    expected = [(doc_id, f"{prints[text]:016x}", smallest[label[prints[text]]]) for doc_id, text in rows]
    key = lambda row: (row[0] is not None, row)
    assert sorted(map(tuple, near_copies(table).collect()), key=key) == sorted(expected, key=key)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
