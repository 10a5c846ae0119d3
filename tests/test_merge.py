"""The set-wise payload merge equals applying the payloads one at a time."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from shredlake.plans import words as W

REGIONS = ["Ash", "ash", "Ash  ", "Birch", "BIRCH", None]
WORDS = ["one", "One", "one ", "two", "Two", "three", "a-very-long-word-over-twenty", None]


def _mk(s):
    return None if s is None else s.rstrip(" ").lower()


def _brute(stored, payloads, width=20):
    """Apply payloads in (sent_at, payload_id) order, each accepted whole or rejected with a reason."""
    table = {(_mk(r), n): [r, n, w] for r, n, w in stored}
    rejected = {}
    for pid, sent, region, elems in sorted(payloads, key=lambda p: (p[1], p[0])):
        if elems is None:
            rejected[pid] = "unparsable body"
            continue
        elems = [(n, None if w is None else w[:width]) for n, w in elems]
        if region is None or any(n is None for n, _ in elems):
            rejected[pid] = "missing region" if region is None else "missing number"
            continue
        by_key: dict = {}
        for n, w in elems:
            by_key.setdefault(n, set()).add(w)
        if any(len({_mk(w) if w is not None else None for w in ws}) > 1 for ws in by_key.values()):
            rejected[pid] = "conflicting numbers"
            continue
        rk = _mk(region)
        if any(None in ws and (rk, n) not in table for n, ws in by_key.items()):
            rejected[pid] = "missing word"
            continue
        for n, ws in by_key.items():
            spelled = [w for w in ws if w is not None]
            if not spelled:
                continue
            word = min(spelled)
            if (rk, n) in table:
                row = table[(rk, n)]
                if _mk(row[2]) != _mk(word):
                    row[2] = word
            else:
                table[(rk, n)] = [region, n, word]
    return sorted(tuple(v) for v in table.values()), rejected


def _random_payloads(seed, count=60):
    rng = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    payloads = []
    for pid in range(count):
        sent = base + dt.timedelta(minutes=rng.randrange(0, 30))  # repeated times: payload_id breaks ties
        region = rng.choice(REGIONS)
        roll = rng.random()
        if roll < 0.05:
            payloads.append((pid, sent, region, None, "not json at all"))
            continue
        if roll < 0.08:
            payloads.append((pid, sent, region, None, json.dumps([1, 2])))
            continue
        elems = []
        for _ in range(rng.randrange(0, 5)):
            number = rng.choice([1, 2, 3, 4, None]) if rng.random() < 0.1 else rng.choice([1, 2, 3, 4])
            elems.append((number, rng.choice(WORDS)))
        body = json.dumps([{"number": n, "word": w} for n, w in elems], ensure_ascii=False)
        payloads.append((pid, sent, region, elems, body))
    return payloads


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_flat_upsert_equals_one_at_a_time(spark, seed):
    stored = [("Ash", 1, "one"), ("Birch", 2, "Two"), ("Cedar", 3, "three")]
    payloads = _random_payloads(seed)
    stored_df = spark.createDataFrame(stored, "region string, number int, word string")
    payload_df = spark.createDataFrame(
        [(pid, sent, region, body) for pid, sent, region, _, body in payloads],
        "payload_id bigint, sent_at timestamp_ntz, region string, body string",
    )
    table, rejected = W.upsert_flat(stored_df, payload_df)
    expected_rows, expected_rejected = _brute(stored, [(p[0], p[1], p[2], p[3]) for p in payloads])
    assert sorted(tuple(r) for r in table.select("region", "number", "word").collect()) == expected_rows
    assert {r.payload_id: r.reason for r in rejected.collect()} == expected_rejected


def test_nested_upsert_keeps_regions_and_rejects_conflicts(spark):
    stored = spark.createDataFrame([("Ash", 1, "one")], "region string, number int, word string")
    bodies = [
        (1, dt.datetime(2026, 1, 1), json.dumps([{"region": "ASH ", "sequence": [{"number": 1, "word": "uno"}, {"number": 2, "word": "dos"}]}])),
        # Conflicting words for one key: the whole payload is refused.
        (2, dt.datetime(2026, 1, 2), json.dumps([{"region": "Birch", "sequence": [{"number": 1, "word": "x"}, {"number": 1, "word": "y"}]}])),
        # An empty sequence flattens to a row without a number, so this payload is refused too.
        (3, dt.datetime(2026, 1, 3), json.dumps([{"region": "Cedar", "sequence": []}])),
    ]
    payloads = spark.createDataFrame(bodies, "payload_id bigint, sent_at timestamp_ntz, body string")
    table, rejected = W.upsert_nested(stored, payloads)
    assert sorted(tuple(r) for r in table.select("region", "number", "word").collect()) == [("ASH ", 2, "dos"), ("Ash", 1, "uno")]
    assert {r.payload_id: r.reason for r in rejected.collect()} == {2: "conflicting numbers", 3: "missing number"}
