"""Near copies by SimHash fingerprints that differ in few bits, found by hashing balls.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of the text's word
shingles.  Two fingerprints at most ``2 h`` bits apart have a common variant within ``h`` bits of
both.  So each distinct fingerprint emits all its variants within half the radius, the variants
are shuffled, and fingerprints that meet on one are linked.

With an odd radius ``2 h + 1`` the halves leave one bit over.  The bits are therefore cut into
three parts, and each part is left out in turn: the one that is left out may differ, so at most
``2 h`` other bits do for one of the parts, and the variants of the rest meet.  These meetings are
checked on the whole fingerprints.

Only connectivity is wanted, so pairs aren't listed.  Those that meet on a whole variant are all
within the radius of each other and link to the first of them; after that, only fingerprints of
different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shredlake.llm.components import linked_components
from shredlake.workspace import freeze

_BITS = 64
_PARTS = [(1 << 22) - 1, ((1 << 21) - 1) << 22, ((1 << 21) - 1) << 43]
_PIECE = 255 * 64  # shingles hashed at once; counts of 255 fit into a byte
_COMPARED = 4096  # fingerprints of one variant that are compared within a task


def _set_bits(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit set."""
    bits = np.zeros((-(-len(hashes) // 255) * 255, _BITS), dtype=np.uint8)
    bits[: len(hashes)] = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little").reshape(-1, _BITS)
    return bits.reshape(-1, 255, _BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a text; 0 without words.  A to Z count as lower case."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(len(words), shingle_words)
    total = len(words) - width + 1
    counts = np.zeros(_BITS, dtype=np.int64)
    for at in range(0, total, _PIECE):
        end = min(at + _PIECE, total)
        counts += _set_bits([xxh64_intdigest(b" ".join(words[k : k + width]), 42) for k in range(at, end)])
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, "id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << _BITS) if value >> (_BITS - 1) else value


def _variants(fingerprints: DataFrame, flips: int, parts: list[int]) -> DataFrame:
    """The rows with each ``variant`` that has up to ``flips`` other bits, each part left out in turn."""
    masks = []
    for part in parts:
        kept = [k for k in range(_BITS) if not part >> k & 1]
        for count in range(flips + 1):
            masks += [(~part & ((1 << _BITS) - 1), sum(1 << k for k in chosen)) for chosen in combinations(kept, count)]
    ball = F.array(*(F.struct(F.lit(_signed(keep)).alias("keep"), F.lit(_signed(flip)).alias("flip")) for keep, flip in masks))
    spread = fingerprints.select("*", F.inline(ball))
    return spread.select(F.col("fingerprint").bitwiseAND(F.col("keep")).bitwiseXOR(F.col("flip")).alias("variant"), *fingerprints.columns)


def _meetings(variants: DataFrame) -> DataFrame:
    return variants.repartition("variant").sortWithinPartitions("variant", "fingerprint")


def _first_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every fingerprint to the first one that has the same variant."""
    last_variant = last_first = None
    for batch in batches:
        if not len(batch):
            continue
        variant, own = batch["variant"].to_numpy(), batch["fingerprint"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], variant[1:] != variant[:-1])))
        firsts = own[starts]
        if variant[0] == last_variant:
            firsts[0] = last_first
        first = np.repeat(firsts, np.diff(np.append(starts, len(own))))
        last_variant, last_first = variant[-1], first[-1]
        linked = own != first
        yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(first[linked])], ["a", "b"])


def _compared(radius: int, most: int):
    """Links (a, b) between the components that meet on a variant.

    At most ``most`` fingerprints are held.  Where more meet, all are handed on with their variant.
    """

    def links(own: np.ndarray, component: np.ndarray) -> list[tuple]:
        found = set()
        own = own.view(np.uint64)
        for k in range(0, len(own), 256):
            near = np.bitwise_count(own[k : k + 256, None] ^ own[None, :]) <= radius
            a, b = np.nonzero(near & (component[k : k + 256, None] < component[None, :]))
            found.update(zip(component[a + k].tolist(), component[b].tolist()))
        return [(a, b, None, None) for a, b in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, size, crowded = None, [], 0, False

        def close() -> list[tuple]:
            if crowded or size < 2:
                return []
            own, component = np.ascontiguousarray(np.concatenate(held, axis=1))
            return links(own, component) if (component != component[0]).any() else []

        for batch in batches:
            if not len(batch):
                continue
            variant = batch["variant"].to_numpy()
            values = np.stack([batch["fingerprint"].to_numpy(), batch["component"].to_numpy()])
            starts = np.flatnonzero(np.concatenate(([True], variant[1:] != variant[:-1])))
            ends = np.append(starts[1:], len(variant))
            # Most variants are met once; only the first and last run can go on in another batch.
            several = (ends - starts > 1) | (starts == 0) | (ends == len(variant))
            out: list[tuple] = []
            for start, end in zip(starts[several].tolist(), ends[several].tolist()):
                if variant[start] != key:
                    out += close()
                    key, held, size, crowded = variant[start], [], 0, False
                held.append(values[:, start:end])
                size += end - start
                if size > most:
                    crowded = True
                if crowded:
                    out += [(None, component, own, int(key)) for own, component in np.concatenate(held, axis=1).T.tolist()]
                    held = []
            yield _rows(out)
        yield _rows(close())

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "fingerprint", "variant"])


def _crowded_links(crowded: DataFrame, radius: int) -> DataFrame:
    """Links between the components of crowded variants: those outside a variant's largest
    component are compared with all of its fingerprints."""
    sizes = crowded.groupBy("variant", "component").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("variant").agg(F.max(F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("several")).where("several > 1")
    rows = crowded.join(main.select("variant", F.col("main.component").alias("main")), "variant")
    outside = rows.where("component <> main").select("variant", F.col("fingerprint").alias("other"), F.col("component").alias("a"))
    near = F.bit_count(F.col("other").bitwiseXOR(F.col("fingerprint"))) <= radius
    return outside.join(rows, "variant").where((F.col("a") != F.col("component")) & near).select("a", F.col("component").alias("b")).distinct()


def linked_fingerprints(fingerprints: DataFrame, radius: int = 3, compared: int = _COMPARED) -> DataFrame:
    """(fingerprint, component) of distinct fingerprints linked at ``radius`` or fewer bits.

    A component is named by one of its fingerprints.  ``compared`` bounds what one task holds of
    a variant; it never changes the result.
    """
    half = radius // 2
    links = _meetings(_variants(fingerprints, half, [0])).mapInArrow(_first_links, "a long, b long")
    near = linked_components(freeze(links.distinct())).select(F.col("node").alias("fingerprint"), "component")
    named = fingerprints.join(near, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    if radius % 2 == 0:
        return named
    named = freeze(named)
    found = freeze(_meetings(_variants(named, half, _PARTS)).mapInArrow(_compared(radius, compared), "a long, b long, fingerprint long, variant long"))
    crowded = found.where("variant is not null").select("variant", "fingerprint", F.col("b").alias("component"))
    joined = linked_components(found.where("variant is null").select("a", "b").union(_crowded_links(crowded, radius)))
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return named.join(joined, "component", "left").select("fingerprint", F.coalesce("joined", "component").alias("component"))


def near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(id_col, fingerprint, component_id) of every row, linked by near fingerprints.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest id reachable by
    links.  A null, empty or blank text has fingerprint zero, which links like any other.  Rows
    with a null id or an id given twice stay rows of their own; a null id never names a component.
    Other columns are ignored.  An empty table gives an empty result.
    """
    rows = freeze(with_fingerprints(documents, id_col, text_col, shingle_words))
    firsts = freeze(rows.groupBy("fingerprint").agg(F.min("id").alias("first")))
    linked = freeze(firsts.join(linked_fingerprints(firsts.select("fingerprint"), radius), "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, "component").select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")
