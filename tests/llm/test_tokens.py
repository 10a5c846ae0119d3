"""Token ids, packing and training order: exact round trips."""

from __future__ import annotations

import os
import random
import struct
import zlib

import numpy as np
import pytest

from shredlake.llm.token_packing import pack_documents, pack_lengths
from shredlake.llm.tokens import token_ids, vocabulary
from shredlake.llm.training_order import permuted, read_training_order, write_training_order
from shredlake.workspace import new_folder

# Made-up texts with odd spacing, signs and scripts.
TEXTS = [None, "", " ", "  two  spaces ", "don't  stop\n\n now", "Ünï 漢字  x", "a" * 300, "tab\tand\r\nline", "<|endoftext|> ordinary", "word " * 60_000, "same", "same"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference_ids(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_ids_equal_the_files_own_tokenizer(path, reference_ids):
    assert [token_ids(vocabulary(path), t).tolist() for t in TEXTS] == reference_ids


def best_fit(counts, capacity):
    """Sequences used by packing one piece at a time, longest first."""
    rooms = []
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        fitting = min((r for r in rooms if r >= length), default=None)
        if fitting is not None:
            rooms.remove(fitting)
        rooms.append((capacity if fitting is None else fitting) - length)
    return len(rooms)


def test_all_pieces_fit_and_few_sequences_are_used():
    rng = random.Random(1)
    for _ in range(30):
        counts = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(rng.randint(1, 60))}
        runs = pack_lengths(dict(counts), 100)
        packed: dict[int, int] = {}
        for times, held in runs:
            assert sum(length * copies for length, copies in held) <= 100
            for length, copies in held:
                packed[length] = packed.get(length, 0) + times * copies
        assert packed == counts
        assert sum(times for times, _ in runs) <= best_fit(counts, 100) + 1


def test_pieces_rebuild_the_documents(spark, path, reference_ids):
    table = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, part int").repartition(3)
    rows = pack_documents(table, path, capacity=64).collect()
    whole = {k: [*ids, 0] for k, ids in enumerate(reference_ids)}
    pieces: dict[int, list] = {}
    places: dict[int, list] = {}
    for r in rows:
        ids = whole[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"]))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for k, found in pieces.items():
        found.sort()
        assert [p for p, _, _ in found] == list(range(len(found)))
        assert sum(n for _, _, n in found) == len(whole[k])
        assert all(n == 64 for _, _, n in found[1:])
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(table.limit(0), path).count() == 0


def test_permutation_hits_every_place_once():
    for bound in (1, 2, 7, 1000):
        assert sorted(permuted(np.arange(bound), bound, key=5)) == list(range(bound))
    assert list(permuted(np.arange(1000), 1000, 5)) != list(permuted(np.arange(1000), 1000, 6))


def test_shards_hold_every_id_and_can_be_resumed(spark, path, reference_ids):
    table = spark.createDataFrame([(t,) for t in TEXTS], "text string").repartition(3)
    folder = new_folder(spark, "order")
    write_training_order(table, folder, path, key=1, shards=4, length=32)
    rows = read_training_order(spark, folder, length=32).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    ids = np.concatenate([np.frombuffer(r["ids"], dtype="<u2") for r in rows])
    wanted = np.concatenate([np.array(x) for x in reference_ids if x])
    assert np.array_equal(np.bincount(ids, minlength=50257)[1:], np.bincount(wanted.astype(int), minlength=50257)[1:])
    assert [r["slot"] for r in read_training_order(spark, folder, first=9, length=32).orderBy("slot").collect()] == list(range(9, len(rows)))
