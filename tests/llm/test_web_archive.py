"""Archives: round trip, and recovery from damage made for the test."""

from __future__ import annotations

import random
import zlib

from shredlake.llm.web_archive import payload_digest, read_archives, salvage, write_archives
from shredlake.workspace import new_folder

PAGES = [(1, "http://a.example/", "<p>same</p>"), (2, None, None), (3, "http://b.example/x y", "<p>same</p>"), (4, "u", ""), (5, "u", "Ü" * 100_000), (6, "u", "z" * (17 << 20)), (7, "u", "last")]


def test_round_trip(spark):
    folder = new_folder(spark, "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), folder, per_file=3)
    rows = {r["record_id"]: r for r in read_archives(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        row, payload = rows[f"<urn:page:{page}>"], (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), payload_digest(payload))
        twin = {1: 3, 2: 4}.get(page)
        assert row["record_type"] == ("revisit" if twin else "response")
        assert row["refers_to"] == (f"<urn:page:{twin}>" if twin else None)
        assert row["payload"] == (None if twin else payload)


def test_records_after_damage_are_recovered(spark):
    folder = new_folder(spark, "archives")
    write_archives(spark.createDataFrame(PAGES[:5], "page_id long, url string, html string").coalesce(1), folder)
    content = bytes(spark.read.format("binaryFile").load(folder).orderBy("length", ascending=False).first()["content"])
    whole = list(salvage(content))
    assert all(r["record_type"] != "gap" for r in whole)
    second = whole[1]
    middle = second["offset"] + second["length"] // 2
    damaged = b"noise" + content[:middle] + b"\x00\xff\x00\xff" + content[middle + 4 :] + b"\x1f\x8b\x08cut"
    found = list(salvage(damaged))
    assert [r["record_id"] for r in found if r["record_type"] != "gap"] == [r["record_id"] for r in whole if r is not second]
    gaps = [(r["offset"], r["length"]) for r in found if r["record_type"] == "gap"]
    assert gaps == [(0, 5), (second["offset"] + 5, second["length"]), (len(content) + 5, 6)]
    assert sum(r["length"] for r in found) == len(damaged)


def test_plain_archives_are_read_too():
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    found = list(salvage(record + b"??" + record))
    assert [r["record_type"] for r in found] == ["metadata", "gap", "metadata"]
    assert list(salvage(b"")) == []


def test_long_urls_are_read_back(spark):
    folder, url = new_folder(spark, "archives"), "data:," + "x" * 200_000
    write_archives(spark.createDataFrame([(1, url, "page"), (2, "u", "other")], "page_id long, url string, html string"), folder)
    assert {r["record_id"]: r["url"] for r in read_archives(spark, folder).collect()} == {"<urn:page:1>": url, "<urn:page:2>": "u"}


def test_sound_records_of_a_damaged_member_are_kept():
    # Records and damage are made up for the test.
    rng = random.Random(3)
    bodies = [bytes(rng.choices(b"abcdefgh", k=20_000)) for _ in range(9)]
    records = [b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: %d\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: 20000\r\n\r\n%s\r\n\r\n" % (k, payload_digest(b).encode(), b) for k, b in enumerate(bodies)]
    ids = lambda data: [r.get("record_id", "gap") for r in salvage(data)]
    for level in (0, 6):
        member = zlib.compress(b"".join(records), level, 31)
        assert ids(member) == [str(k) for k in range(9)]
        cut = ids(member[: len(member) // 2] + zlib.compress(records[8], level, 31))
        assert cut == ["0", "1", "2", "3", "gap", "8"]
        assert ids(member[:-8] + b"\0" * 8) == [*map(str, range(9)), "gap"]
    altered = records[4].replace(bodies[4][:50], b"x" * 50)
    assert ids(zlib.compress(b"".join([*records[:4], altered, *records[5:]]), 6, 31)) == ["0", "1", "2", "3", "gap", "5", "6", "7", "8"]


def test_pages_without_or_with_repeated_ids(spark):
    pages = [(None, "a", "same"), (5, "b", "same"), (5, "c", "other"), (7, "d", "other"), (None, "e", "alone"), (None, "f", "alone")]
    for rows in (pages, []):
        folder = new_folder(spark, "archives")
        write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
        name = lambda page: f"<urn:page:{'none' if page is None else page}>"
        wanted = {(name(p), u, {"a": name(5), "c": name(7)}.get(u)) for p, u, _ in rows}
        found = read_archives(spark, folder).select("record_id", "url", "refers_to").collect()
        assert len(found) == len(rows) and set(map(tuple, found)) == wanted
