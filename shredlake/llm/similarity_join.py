"""Documents grouped by the Jaccard similarity of their word shingles.

Exact copies (equal shingle sets) are first reduced to one representative.  For the rest,
shingles are put in one global order, rare ones first, and each document keeps a prefix of its
sorted set.  Two sets that are similar enough share at least L shingles within prefixes that
are L - 1 longer than the shortest safe prefix.  Every document picks its own L: the longer
prefix costs more index entries but demands more shared entries before a pair is verified, so
L is the one with the smallest estimated cost.  A pair must share the smaller L of the two, and
more where its sizes leave less room for differences.  Of a pair, the shorter document needs
only the brief part of its prefix, because it can't be similar to a longer one otherwise.

Only connectivity is wanted, so the pairs within a large group of near copies aren't listed.
In crowded shingles each document is first compared with a few central ones; the full join
then looks only at pairs that aren't connected yet.  Each document has a parity sketch: bit k
tells whether an odd number of its shingles falls on k.  Two sketches differ in at most as many
bits as the sets differ in shingles, so pairs whose sketches differ in too many are left out
without a loss.  Pairs that pass are compared by wider sketches, which grow with the document,
and only those that pass again by their whole sets, which are many times larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shredlake.llm.components import linked_components
from shredlake.llm.samples import small_batches
from shredlake.llm.word_hashes import mix, shingles, word_hashes
from shredlake.workspace import freeze, new_folder

_SEEN_OFTEN = 5  # documents of one task that a shingle must be in to count as frequent there
_FREQUENT = 1 << 17  # most frequent shingles kept for the order; it decides cost, never results
_CROWDED = 24  # documents sharing a shingle from which on central ones are compared first
_LONGEST = 6  # largest L
_FILTER_BITS = 1 << 24  # size of the hashed filter of documents to verify
_SKETCH = ["odd_0", "odd_1", "odd_2", "odd_3"]  # columns of 64 sketch bits each


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as a table and read again: large ones take a fraction of a checkpoint's disk."""
    folder = new_folder(rows.sparkSession, "similar-documents")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _texts(batch: pa.RecordBatch, column: int = 1) -> list[bytes | None]:
    return batch.column(column).cast(pa.binary()).to_pylist()


def _sketch(shingles: np.ndarray, bits: int = 64 * len(_SKETCH)) -> np.ndarray:
    """The parity sketch of a set of shingles; ``bits`` is a power of two."""
    places = (shingles & np.uint64(bits - 1)).view(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1).view(np.uint64)


def _wide_sketch(shingles: np.ndarray) -> bytes:
    """A parity sketch with at least four bits a shingle."""
    return _sketch(shingles, max(64, 1 << (4 * len(shingles) - 1).bit_length())).tobytes()


def _differing_bits(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ, the wider one folded to the width of the other."""
    one, other = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
    width = min(len(one), len(other))
    one, other = (np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in (one, other))
    return int(np.bitwise_count(one ^ other).sum())


def _profiles(size: int):
    """Per text (id, shingles, signature, sketch), and per task the shingles seen in several texts."""
    names = ["id", "n", "sig_a", "sig_b", *_SKETCH, "shingle", "seen"]
    width = 3 + len(_SKETCH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often: dict[int, int] = {}
        held, held_size = [], 0

        def fold() -> None:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            several = counts > 1
            for v, c in zip(values[several].tolist(), counts[several].tolist()):
                often[v] = often.get(v, 0) + c
            if len(often) > 4 * _FREQUENT:
                # Of those seen in few texts so far, only the cost of the order depends.
                seen = sorted(often.items(), key=lambda item: item[1], reverse=True)[: 2 * _FREQUENT]
                often.clear()
                often.update(seen)

        for batch in batches:
            rows = []
            for words in word_hashes(_texts(batch)):
                s = shingles(words, size)
                rows.append((len(s), int(mix(s).sum(dtype=np.uint64)), int(mix(s * np.uint64(3)).sum(dtype=np.uint64)), *_sketch(s).tolist()))
                held.append(s)
                held_size += len(s)
                if held_size > 2_000_000:
                    fold()
                    held, held_size = [], 0
            cols = np.array(rows, dtype=np.uint64).reshape(-1, width).view(np.int64)
            nulls = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(cols[:, k]) for k in range(width)), nulls, nulls], names)
        if held:
            fold()
        top = {v: c for v, c in often.items() if c >= _SEEN_OFTEN}
        if top:
            nulls = pa.nulls(len(top), pa.int64())
            keys = np.fromiter(top.keys(), dtype=np.uint64, count=len(top)).view(np.int64)
            yield pa.RecordBatch.from_arrays([nulls] * (1 + width) + [pa.array(keys), pa.array(list(top.values()), pa.int64())], names)

    return run


def _prefixes(size: int, percent: int, frequent, copies):
    """Per text its number of shingles, its prefix in the global order, that one's brief part and
    how many of its entries, the first ones, aren't among the most frequent shingles; and whether
    its slot is in the filter of copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in batches:
            sizes, briefs, rares, found = [], [], [], []
            for words in word_hashes(_texts(batch)):
                s = shingles(words, size)
                n = len(s)
                seen = np.ones(n, dtype=np.int64)
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    seen = np.where(known[at] == s, counts[at], 1)
                s = s[np.lexsort((s, seen))]
                seen = np.sort(seen)
                shortest = n - -(-percent * n // 100) + 1 if n else 0
                # Cost of L: entries that its prefix meets, and at most a share 1/L of them as candidates.
                met = np.cumsum(seen)[shortest - 1 : shortest - 1 + _LONGEST] if n else seen
                steps = np.arange(1, len(met) + 1)
                need = int(np.argmin(met + 20 * met / steps)) + 1 if n else 1
                sizes.append(n)
                briefs.append(n - -(-2 * percent * n // (100 + percent)) + need)
                found.append(s[: shortest + need - 1].view(np.int64))
                rares.append(int(np.searchsorted(seen, 1, side="right")))
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in found]))).astype(np.int32)
            flat = np.concatenate(found) if found else np.empty(0, dtype=np.int64)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(briefs, pa.int32()), pa.array(rares, pa.int32()), lists, _in_filter(copies, batch.column(2))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "brief", "rare", "prefix", "may_be_copy"])

    return run


def _slot(column: str):
    return F.pmod(F.xxhash64(column), F.lit(_FILTER_BITS)).cast("long")


def _filter_of(ids: DataFrame):
    """A hashed filter of fixed size of the column ``id``, for all tasks; it holds some other ids too."""
    slots = ids.select(_slot("id").alias("slot")).groupBy(F.expr("slot div 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 32 as int)))").alias("bits")).toPandas()
    words = np.zeros(_FILTER_BITS // 32, dtype="<u4")
    words[slots["word"].to_numpy(dtype=np.int64)] = slots["bits"].to_numpy(dtype=np.int64)
    return ids.sparkSession.sparkContext.broadcast(words.view(np.uint8))


def _in_filter(wanted, slots: pa.Array) -> pa.Array:
    slot = slots.to_numpy()
    return pa.array((wanted.value[slot >> 3] >> (slot & 7) & 1).astype(bool))


def _of_wanted(size: int, wanted, made, kind: pa.DataType):
    """(id, n, made) of the texts whose slot is in the filter, ``made`` from their shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(_in_filter(wanted, batch.column(2)))
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = [shingles(words, size) for words in word_hashes(_texts(part))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([made(s) for s in sets], kind)], ["id", "n", "made"])

    return run


def _with_both(pairs: DataFrame, made: DataFrame) -> DataFrame:
    """The pairs (a, b) with what was made of either document."""
    for side in ("a", "b"):
        pairs = pairs.join(made.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("made").alias(f"made_{side}")), side)
    return pairs.select("a", "b", "n_a", "n_b", "made_a", "made_b")


def _close_sketches(percent: int):
    """The pairs whose wide sketches differ in no more bits than the sets of linked documents may."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            sketches = zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())
            close = [(100 + percent) * _differing_bits(*s) <= (100 - percent) * sum(n) for n, s in zip(sizes, sketches)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return run


def _verified(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough, checked on the whole sets.

    The sets of the documents in question are hashed again from their texts.  A hashed filter of
    fixed size tells which; where it errs, a set is made in vain.  Wide sketches of the sets are
    compared first, so that whole sets are shuffled for few pairs that don't link.
    """
    texts = texts.select("id", "text", _slot("id").alias("slot"))

    def made_of(pairs: DataFrame, made, kind: pa.DataType, ddl: str) -> DataFrame:
        wanted = _filter_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        return _stored(texts.mapInArrow(_of_wanted(size, wanted, made, kind), f"id long, n long, made {ddl}"))

    pairs = freeze(pairs)
    sketches = made_of(pairs, _wide_sketch, pa.binary(), "binary")
    close = freeze(_with_both(pairs, sketches).mapInArrow(_close_sketches(percent), "a long, b long").distinct())
    sets = made_of(close, lambda s: s.view(np.int64), pa.list_(pa.int64()), "array<long>")
    both = _with_both(close, sets).withColumn("same", F.size(F.array_intersect("made_a", "made_b")))
    return freeze(both.where(100 * F.col("same") >= percent * (F.col("n_a") + F.col("n_b") - F.col("same"))).select("a", "b"))


def _close_in_size(percent: int):
    return 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")


def _may_link(percent: int):
    """Whether the sketches of a and b differ in no more bits than the sets of linked documents may."""
    bits = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in _SKETCH[1:]), F.bit_count(F.col(f"{_SKETCH[0]}_a").bitwiseXOR(F.col(f"{_SKETCH[0]}_b"))))
    return (100 + percent) * bits <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _central_pairs(crowded: DataFrame, sketches: DataFrame, percent: int, turn: int) -> DataFrame:
    """Each document of a crowded shingle with at most three central ones.

    The most central document has most crowded shingles, so it is the least altered copy; two
    random orders give the others.  Of its shingles' first documents in an order, a document
    takes the very first, so documents with many shingles in common mostly take the same.
    """
    share = crowded.groupBy("id").agg(F.count(F.lit(1)).alias("crowds"))
    rows = crowded.join(share, "id")
    orders = [F.col("crowds"), F.xxhash64("id", F.lit(2 * turn)), F.xxhash64("id", F.lit(2 * turn + 1))]
    first = rows.groupBy("shingle").agg(*(F.max(F.struct(o.alias("order"), "id", "n")).alias(f"c{k}") for k, o in enumerate(orders)))
    taken = crowded.join(first, "shingle").groupBy(F.col("id").alias("a"), F.col("n").alias("n_a")).agg(F.array(*(F.max(f"c{k}") for k in range(len(orders)))).alias("central"))
    pairs = taken.select("a", "n_a", F.explode("central").alias("c")).select("a", "n_a", F.col("c.id").alias("b"), F.col("c.n").alias("n_b"))
    pairs = pairs.where(F.col("a") != F.col("b")).where(_close_in_size(percent))
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in _SKETCH)), side)
    pairs = pairs.where(_may_link(percent))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _met_entries(entries: DataFrame, percent: int) -> DataFrame:
    """The entries whose shingle is in several prefixes, with the number of those as ``docs``.

    Most entries are rare shingles, which are shuffled once.  Of those, only entries are kept that
    another one can pair with: of documents close in size, the shorter has it in its brief part.
    The most frequent ones, at most ``_FREQUENT`` different shingles, are counted before the
    shuffle and stay where they are.
    """
    by_size = Window.partitionBy("shingle").orderBy("n", "id")
    brief = F.when(F.col("at") < F.col("brief"), F.col("n"))
    shorter = F.last(brief, ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    longer = F.lead("n").over(by_size)
    pairs = (100 * shorter >= percent * F.col("n")) | (100 * brief >= percent * longer)
    rare = entries.where("at < rare").withColumns({"docs": F.count(F.lit(1)).over(Window.partitionBy("shingle")), "pairs": pairs}).where("pairs").drop("pairs")
    often = entries.where("at >= rare")
    often = often.join(F.broadcast(often.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"))), "shingle")
    return rare.unionByName(often).where("docs > 1").drop("rare")


def _open_entries(entries: DataFrame, components: DataFrame | None) -> DataFrame:
    """Entries of the shingles whose documents aren't all connected, with their component, the
    shingle's most common component, its number of documents and those outside that component."""
    rows = entries.withColumn("component", F.col("id"))
    if components is not None:
        rows = entries.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = rows.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"))
    groups = sizes.groupBy("shingle").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("docs"))
    groups = groups.where(F.col("docs") > F.col("main.size")).select("shingle", F.col("main.component").alias("main"), "docs", (F.col("docs") - F.col("main.size")).alias("outside"))
    return rows.join(groups, "shingle")


def _all_pairs(entries: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents not connected yet that share enough prefix entries."""
    columns = ("id", "n", "brief", "full", "at", "component", *_SKETCH)
    entries = entries.join(sketches, "id")
    a = entries.where("component <> main").select("shingle", "main", *(F.col(c).alias(f"{c}_a") for c in columns))
    b = entries.select("shingle", *(F.col(c).alias(f"{c}_b") for c in columns))
    a_shorter = F.struct("n_a", "id_a") < F.struct("n_b", "id_b")
    in_brief = F.when(a_shorter, F.col("at_a") < F.col("brief_a")).otherwise(F.col("at_b") < F.col("brief_b"))
    met = a.join(b, "shingle").where("component_a <> component_b and (component_b = main or id_a < id_b)").where(_close_in_size(percent) & in_brief & _may_link(percent))
    # Entries of either part that the other document may lack, given how many it must share.
    overlap = F.expr(f"({percent} * (n_a + n_b) + {99 + percent}) div {100 + percent}")
    room = F.when(a_shorter, F.least(F.col("brief_a") - F.col("n_a"), F.col("full_b") - F.col("n_b"))).otherwise(F.least(F.col("full_a") - F.col("n_a"), F.col("brief_b") - F.col("n_b")))
    pair = met.groupBy(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
    return pair.agg(F.count(F.lit(1)).alias("shared"), F.max(overlap + room).alias("needed")).where("shared >= needed").select("a", "b")


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """(id_col, n_shingles, component_id): the group of every document linked by similarity.

    Two documents link when 100 * |A and B| >= percent * |A or B| for their sets of distinct
    word shingles.  ``component_id`` is the smallest id reachable by links.  A null, empty or
    blank text has no shingles and links with nothing; rows without an id are left out; an id
    given twice with different texts counts as one document linked through either.  Other columns
    are ignored.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    small_batches(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    profile = _stored(texts.mapInArrow(_profiles(shingle_words), ", ".join(f"{c} long" for c in ("id", "n", "sig_a", "sig_b", *_SKETCH, "shingle", "seen"))))
    docs = profile.where("id is not null").select("id", "n", "sig_a", "sig_b")
    sketches = profile.where("id is not null").select("id", *_SKETCH).distinct()
    copies = docs.where("n > 0").groupBy("sig_a", "sig_b", "n").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("times"))
    copies = copies.where("times > 1").drop("times")
    firsts = freeze(docs.join(copies, ["sig_a", "sig_b", "n"], "left").select("id", "n", F.coalesce("first", "id").alias("first")))

    top = profile.where("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen")).orderBy(F.desc("seen"), "shingle").limit(_FREQUENT).toPandas()
    known, counts = top["shingle"].to_numpy(dtype=np.int64).view(np.uint64), top["seen"].to_numpy(dtype=np.int64)
    order = np.argsort(known)
    frequent = spark.sparkContext.broadcast((known[order], counts[order]))

    copies = _filter_of(firsts.where("id <> first").select("id"))
    slotted = texts.select("id", "text", _slot("id").alias("slot"))
    prefixes = _stored(slotted.mapInArrow(_prefixes(shingle_words, percent, frequent, copies), "id long, n long, brief int, rare int, prefix array<long>, may_be_copy boolean"))
    # Only documents that may be copies are looked up, so most prefixes aren't shuffled.
    unsure = prefixes.where("may_be_copy").join(firsts.where("id = first").select("id"), "id", "left_semi")
    kept = prefixes.where("not may_be_copy").unionByName(unsure)
    entries = _stored(_met_entries(kept.select("id", "n", "brief", "rare", F.size("prefix").alias("full"), F.posexplode("prefix").alias("at", "shingle")), percent))

    links, components, before = None, None, float("inf")
    crowded = entries.where(F.col("docs") >= _CROWDED).drop("docs")
    for turn in range(4):
        still = _stored(_open_entries(crowded, components).where(F.col("docs") >= _CROWDED).select("shingle", "id", "n", "outside"))
        # An entry meets as many others in the full join as there are outside the main component.
        rows, meetings = still.agg(F.count(F.lit(1)), F.sum("outside")).first()
        # Where central documents connect few of the rest, another turn costs more than it saves.
        if not rows or meetings <= _CROWDED * rows or meetings > 0.75 * before:
            break
        before = meetings
        new = _verified(texts, _central_pairs(still, sketches, percent, turn), shingle_words, percent)
        links = new if links is None else links.union(new)
        components = linked_components(links)
    rest = _verified(texts, _all_pairs(_open_entries(entries.drop("docs"), components), sketches, percent), shingle_words, percent)
    components = linked_components(rest if links is None else links.union(rest))

    named = firsts.join(components.withColumnRenamed("node", "first"), "first", "left")
    return named.groupBy("id").agg(F.max("n").alias("n_shingles"), F.min(F.coalesce("component", "first")).alias("component_id")).withColumnRenamed("id", id_col)
