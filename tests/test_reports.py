"""Reports over the loaded tables against brute force on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from shredlake.plans import reports as R

FAR = dt.datetime(9999, 12, 31)


def _key(s):
    return None if s is None else s.rstrip(" ").lower()


def _brute_overlaps(rows):
    kept = [r for r in rows if r[3] is not None and r[2] is not None]
    out = set()
    for a, b in combinations(sorted(kept), 2):
        if a[1] != b[1] or _key(a[2]) != _key(b[2]):
            continue
        a_end, b_end = a[4] or FAR, b[4] or FAR
        if a[3] < b_end and b[3] < a_end:
            ends = [e for e in (a[4], b[4]) if e is not None]
            out.add((a[0], b[0], a[1], max(a[3], b[3]), min(ends) if ends else None))
    return out


def _phones(seed):
    rng = random.Random(seed)
    base = dt.datetime(2010, 1, 1)
    rows = []
    for i in range(1, 400):
        # Person 1 holds most rows with one number, spelled several ways: a hot group.
        person = 1 if i % 3 else rng.randrange(2, 30)
        number = rng.choice(["0123 456", "0123 456 ", "0123 456", "0999 1", None]) if person == 1 else rng.choice(["07 1", "07 2"])
        start = None if rng.random() < 0.03 else base + dt.timedelta(days=rng.randrange(0, 4000))
        roll = rng.random()
        if start is None or roll < 0.2:
            end = None
        elif roll < 0.25:
            end = start - dt.timedelta(days=rng.randrange(1, 50))  # an inverted period
        else:
            end = start + dt.timedelta(days=rng.randrange(0, 900))
        rows.append((i, person, number, start, end))
    rows.append((500, 1, "0123 456", base, None))
    rows.append((501, 1, "0123 456", base, None))  # equal starts, both open
    return rows


@pytest.mark.parametrize("bucket_days", [30, 365])
def test_phone_period_overlaps_equal_brute_force(spark, bucket_days):
    rows = _phones(4)
    phone = spark.createDataFrame(
        rows, "phone_id bigint, person_id bigint, dialling_number string, start_date timestamp_ntz, end_date timestamp_ntz"
    )
    got = R.phone_period_overlaps({"Phone": phone}, bucket_days=bucket_days).collect()
    assert len(got) == len({(r.phone_id_a, r.phone_id_b) for r in got})
    assert {tuple(r) for r in got} == _brute_overlaps(rows)
