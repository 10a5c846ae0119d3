"""Two feeds of payloads merged at once equal applying them one at a time; all payloads are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from shredlake.operators.sequence import with_previous
from shredlake.plans import words as W

REGIONS = ["Ash", "ash", "Ash  ", "Birch", "BIRCH", None]
WORDS = ["one", "One", "one ", "two", "Two", "three", "a-very-long-word-over-twenty", None]


def key(text):
    return None if text is None else text.rstrip(" ").lower()


def apply_in_order(stored, payloads):
    """The table and the log of applying (sent_at, kind, id, rows) one at a time; rows None: not JSON."""
    table = {(key(r), n): (r, n, w) for r, n, w in stored}
    log, rejected = [], {}
    for _, kind, payload_id, rows in sorted(payloads, key=lambda p: p[:3]):
        name = ("nested" if kind else "flat", payload_id)
        words = {}
        for region, number, word in rows or []:
            words.setdefault((key(region), number), []).append((region, word))
        if rows is None:
            rejected[name] = "unparsable body"
        elif any(region is None for region, _ in words):
            rejected[name] = "missing region"
        elif any(number is None for _, number in words):
            rejected[name] = "missing number"
        elif any(len({key(w) for _, w in found}) > 1 for found in words.values()):
            rejected[name] = "conflicting numbers"
        elif any(found[0][1] is None and at not in table for at, found in words.items()):
            rejected[name] = "missing word"
        else:
            for at, found in words.items():
                if found[0][1] is None:
                    continue
                region, word = min(r for r, _ in found), min(w for _, w in found)
                old = table.get(at)
                if old is None or key(old[2]) != key(word):
                    table[at] = (old[0] if old else region, at[1], word)
                    log.append((*name, table[at][0], at[1], old[2] if old else None, word))
    return sorted(table.values()), log, rejected


def made_payloads(seed):
    rng = random.Random(seed)
    flat, nested, plain = [], [], []
    number = lambda: rng.choice([1, 2, 3, None]) if rng.random() < 0.05 else rng.choice([1, 2, 3])
    for payload_id in range(70):
        sent = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(25))
        region = rng.choice(REGIONS)
        items = [(number(), rng.choice(WORDS)) for _ in range(rng.randrange(1, 4))]
        text = lambda pairs: [{"number": n, "word": w} for n, w in pairs]
        if rng.random() < 0.5:
            junk = rng.random() < 0.1
            flat.append((payload_id, sent, region, json.dumps(text(items)) + (" []" if junk else "")))
            plain.append((sent, 0, payload_id, None if junk else [(region, n, w and w[:20]) for n, w in items]))
        else:
            other = rng.choice(REGIONS)
            nested.append((payload_id, sent, json.dumps([{"region": region, "sequence": text(items)}, {"region": other, "sequence": text(items[:1])}])))
            plain.append((sent, 1, payload_id, [(region, n, w) for n, w in items] + [(other, n, w) for n, w in items[:1]]))
    return flat, nested, plain


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_one_at_a_time_and_the_log_replays(spark, seed):
    stored = [("Ash", 1, "one"), ("Birch", 2, "Two"), ("Cedar", 3, "three")]
    flat, nested, plain = made_payloads(seed)
    table, log, rejected = W.merge_feeds(
        spark.createDataFrame(stored, "region string, number int, word string"),
        spark.createDataFrame(flat, "payload_id long, sent_at timestamp_ntz, region string, body string"),
        spark.createDataFrame(nested, "payload_id long, sent_at timestamp_ntz, body string"),
    )
    words, changes, refused = apply_in_order(stored, plain)
    order = lambda row: [(x is not None, x) for x in row]
    assert sorted(map(tuple, table.collect())) == words
    rows = log.collect()
    assert sorted((tuple(r[c] for c in r.__fields__ if c != "sent_at") for r in rows), key=order) == sorted(changes, key=order)
    assert {(r["payload_kind"], r["payload_id"]): r["reason"] for r in rejected.collect()} == refused
    copy = {(r, n): w for r, n, w in stored}
    for r in sorted(rows, key=lambda r: (r["sent_at"], r["payload_kind"], r["payload_id"])):
        assert copy.get((r["region"], r["number"])) == r["old_word"]
        copy[r["region"], r["number"]] = r["new_word"]
    assert sorted((r, n, w) for (r, n), w in copy.items()) == words


def test_previous_values_of_a_hot_key(spark):
    rows = [("hot", k) for k in range(500)] + [("cold", k) for k in range(3)]
    table = spark.createDataFrame(rows, "name string, at int").withColumn("value", F.col("at") * 2)
    got = {(r["name"], r["at"]): r["before"] for r in with_previous(table, ["name"], "at", "value", "before").collect()}
    assert got == {(name, at): (at - 1) * 2 if at else None for name, at in rows}
