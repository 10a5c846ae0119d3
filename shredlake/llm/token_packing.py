"""Documents packed into training sequences of a fixed number of tokens.

Only lengths matter for packing, and there are at most as many as a sequence has tokens.  So
the table of lengths with their counts, whose size doesn't depend on the data, is packed on
the driver, many equal sequences at a time.  First comes the dominance reduction of Martello
and Toth: wherever one small set of pieces provably dominates every other way to fill the
largest piece's sequence, that set is fixed for good.  What is left is packed best-fit, longest
first.  Tasks then turn each piece's rank among the pieces of its length into its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shredlake.llm.tokens import token_ids, vocabulary
from shredlake.workspace import freeze

#: So many sequences, each holding these (length, copies) in this order.
Run = tuple[int, tuple[tuple[int, int], ...]]
_RANK_BITS = 44


def _best_pair(lengths: list[int], counts: dict[int, int], room: int) -> int:
    """Largest sum of two pieces that fits the room, 0 if no two fit."""
    best, low, high = 0, 0, len(lengths) - 1
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > room or (low == high and counts[a] < 2):
            high -= 1
        else:
            best = max(best, a + b)
            low += 1
    return best


def _reduce(counts: dict[int, int], capacity: int) -> Iterator[Run]:
    """Fix dominating sets and take them out of ``counts`` until none is left."""
    changed = True
    while changed:
        changed = False
        for longest in sorted(counts, reverse=True):
            while counts.get(longest):
                counts[longest] -= 1
                lengths = sorted(k for k, n in counts.items() if n)
                room = capacity - longest
                partner = max((k for k in lengths if k <= room), default=0)
                smallest = [k for k in lengths[:3] for _ in range(min(3, counts[k]))][:3]
                dominated = (
                    not partner
                    or partner == room  # nothing fills the sequence better
                    or sum(smallest[:2]) > room  # or len 1: no two pieces fit beside it
                    or len(smallest) < 2
                    or (sum(smallest) > room or len(smallest) < 3) and _best_pair(lengths, counts, room) <= partner
                )
                counts[longest] += 1
                if not dominated:
                    break
                changed = True
                if not partner:
                    times = counts[longest]
                    yield times, ((longest, 1),)
                elif partner == longest:
                    times = counts[longest] // 2
                    yield times, ((longest, 2),)
                    counts[longest] -= times
                else:
                    times = min(counts[longest], counts[partner])
                    yield times, ((longest, 1), (partner, 1))
                    counts[partner] -= times
                counts[longest] -= times


def _best_fit(counts: dict[int, int], capacity: int) -> Iterator[Run]:
    """Longest pieces first, each into the fullest sequence that it fits."""
    open_runs: dict[int, list[Run]] = {}
    rooms = 0  # bit r: there are sequences with r tokens free

    def put(times: int, room: int, held: tuple) -> None:
        nonlocal rooms
        if times:
            open_runs.setdefault(room, []).append((times, held))
            rooms |= 1 << room

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                times, held = open_runs[room].pop()
                if not open_runs[room]:
                    rooms &= ~(1 << room)
            else:
                room, times, held = capacity, left, ()
            each = room // length
            full = min(times, left // each)
            put(full, room - each * length, (*held, (length, each)))
            left -= full * each
            rest = times - full
            if rest and 0 < left < each:
                put(1, room - left * length, (*held, (length, left)))
                left, rest = 0, rest - 1
            if held:
                put(rest, room, held)
    for runs in open_runs.values():
        yield from runs


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Run]:
    """Sequences that hold all pieces, given how many pieces have each length."""
    left = {k: n for k, n in counts.items() if n}
    runs = list(_reduce(left, capacity))
    return runs + list(_best_fit({k: n for k, n in left.items() if n}, capacity))


def _places(runs: list[Run]) -> np.ndarray:
    """Rows (length and first rank as one key, first sequence, copies in each, offset), by key."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, held in runs:
        offset = 0
        for length, copies in held:
            first = used.get(length, 0)
            rows.append((length << _RANK_BITS | first, sequence, copies, offset))
            used[length] = first + times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def _pieces(path: str, capacity: int, end_id: int):
    """The pieces of each document; rank counts the pieces of that length in this task."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = vocabulary(path), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(encoding, text.as_py()), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                at = 0
                for piece in count():
                    size = first if piece == 0 else capacity
                    rows.append((doc, piece, at, size, zlib.crc32(ids[at : at + size]), part, seen[size]))
                    seen[size] += 1
                    at += size
                    if at >= len(ids):
                        break
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return run


def _placed(places):
    """Turn (length, rank over all tasks) into sequence and offset."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, copies, offsets = places.value.T
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, length << _RANK_BITS | rank, side="right") - 1
            nth = rank - (keys[at] & (1 << _RANK_BITS) - 1)
            columns = {n: batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
            columns |= {"sequence_id": pa.array(first[at] + nth // copies[at]), "offset": pa.array(offsets[at] + nth % copies[at] * length)}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def pack_documents(documents: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's token ids, closed by ``end_id``, into sequences of ``capacity`` ids.

    One row per piece: doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers), sequence_id and offset (its
    place there; pieces fill a sequence from 0 without gaps).  Only documents longer than a
    sequence are cut, into full pieces but for the first.  A null or empty text is its end id
    alone.  Repeated rows are packed as often as they occur.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
    pieces = freeze(texts.mapInArrow(_pieces(vocabulary_path, capacity, end_id), schema))
    counts = freeze(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    # At most one row per possible length reaches the driver.
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(pack_lengths(lengths, capacity)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.mapInArrow(_placed(places), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
