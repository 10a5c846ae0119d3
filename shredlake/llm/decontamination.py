"""Benchmark passages found in documents, with DataFrame functions only.

A document is looked at through windows as long as the benchmark item in question.  Windows are
placed where a run of five words also occurs in an item, so that both line up; any window as
similar as asked has such a run.  Each window gets a 64-bit SimHash of its words.  Two
fingerprints that differ in at most R bits agree, in one of four blocks, up to R // 4 bits; the
items' blocks are stored with all such alterations, so an equality join finds every item within
the radius.  The pairs found are then compared exactly by their weighted shingles.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredlake.workspace import freeze

SHINGLE = 5
RADIUS = 15
_BLOCKS = 4
_BITS = 64 // _BLOCKS
_SMALL = 2_000_000  # benchmark shingles that fit every executor


def _words(text: str) -> Column:
    """Lower-case words: runs of letters, digits and marks."""
    return F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}\p{M}]+"), lambda w: w != "")


def _shingles(words: Column, size: int = SHINGLE) -> Column:
    """One hash per run of ``size`` words, in order; none for fewer words."""
    last = F.size(words) - size
    at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))


def _runs(text: str, size: int = SHINGLE) -> Column:
    """The shingles of a text; the inner array makes its words once, not anew for every run of them."""
    return F.flatten(F.transform(F.array(_words(text)), lambda words: _shingles(words, size)))


def _numbered(shingles: str) -> Column:
    """Each of the sorted shingles with its how-manieth occurrence, so that sets of these compare with weights."""
    return F.transform(shingles, lambda s, i: F.xxhash64(s, i - F.array_position(shingles, s)))


def _fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of ``words``: bit k is set if most of the words' hashes have it set."""
    words = rows.select(*keys, F.explode("words").alias("word")).select(*keys, F.xxhash64("word").alias("h"))
    sums = words.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(1))).alias(f"b{k}") for k in range(64)))
    bits = [F.when(2 * F.col(f"b{k}") > F.col("n"), F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long")) for k in range(64)]
    mark = bits[0]
    for bit in bits[1:]:
        mark = mark.bitwiseOR(bit)
    return sums.select(*keys, mark.alias("mark"))


def _blocks(mark: str) -> Column:
    return F.array(*(F.struct(F.lit(b).alias("block"), F.shiftrightunsigned(mark, b * _BITS).bitwiseAND(F.lit((1 << _BITS) - 1)).alias("value")) for b in range(_BLOCKS)))


def _alterations() -> list[int]:
    """Every value with at most RADIUS // 4 of a block's bits set."""
    return [sum(1 << k for k in bits) for n in range(RADIUS // _BLOCKS + 1) for bits in combinations(range(_BITS), n)]


def find_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id_col, item_col, start_word, n_words, similarity) for each item found in a document.

    One row per pair of document and item: the most similar window, the first of equal ones.
    Similarity is the weighted Jaccard of five-word shingles, each weighing as often as it occurs.
    An item of fewer than five words is one shingle as a whole, so it is found where all its words
    follow one another.  Null and empty texts hold nothing, and rows without an id are left out.
    Different texts with equal ids are searched on their own and reported under that id; of rows
    of ``benchmark`` with equal ids one counts.
    """
    every = benchmark.select(F.col(item_col).alias("item"), _words(item_text_col).alias("words")).where("item is not null")
    items = every.where(F.size("words") >= SHINGLE)
    items = freeze(items.dropDuplicates(["item"]).withColumn("shingles", _shingles(F.col("words"))).withColumn("length", F.size("words")))
    runs = freeze(items.select("item", "length", F.posexplode("shingles").alias("within", "shingle")))
    known = runs.select("shingle").distinct()
    if known.count() <= _SMALL:
        known = F.broadcast(known)

    # Rows can share an id, so a document is told apart by its text too.
    texts = documents.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("doc"), F.col(text_col).alias("text")).where("doc.id is not null and text is not null")
    found = texts.select("doc", F.posexplode(_runs("text")).alias("at", "shingle")).join(known, "shingle")
    # A window starts where the item would if the shared run lay at the same place in it.
    placed = freeze(found).join(runs, "shingle").select("doc", F.greatest(F.col("at") - F.col("within"), F.lit(0)).alias("start"), "length").distinct()
    spans = placed.groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    held = texts.join(spans, "doc").select("doc", _words("text").alias("all"), "spans")
    windows = held.select("doc", F.explode("spans").alias("s"), "all").select("doc", "s.start", "s.length", F.slice("all", F.col("s.start") + 1, F.col("s.length")).alias("words"))
    windows = freeze(windows.dropDuplicates(["doc", "start", "length"]))

    # An item's own windows are as long as it is.
    marks = _fingerprints(items, ["item", "length"])
    index = marks.select("item", "length", F.col("mark").alias("item_mark"), F.inline(_blocks("mark")))
    index = index.withColumn("change", F.explode(F.lit(_alterations()))).select("item", "length", "item_mark", "block", F.col("value").bitwiseXOR(F.col("change")).alias("value"))
    probes = _fingerprints(windows, ["doc", "start", "length"]).select("doc", "start", "length", "mark", F.inline(_blocks("mark")))
    near = probes.join(index, ["length", "block", "value"]).where(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= RADIUS)
    pairs = near.select("doc", "start", "length", "item").distinct()

    compared = pairs.join(windows, ["doc", "start", "length"]).withColumn("mine", F.array_sort(_shingles(F.col("words")))).select("doc", "start", "length", "item", _numbered("mine").alias("mine"))
    compared = compared.join(items.withColumn("theirs", F.array_sort("shingles")).select("item", _numbered("theirs").alias("theirs")), "item")
    same = F.size(F.array_intersect("mine", "theirs"))
    scored = compared.withColumn("similarity", same / (F.size("mine") + F.size("theirs") - same)).where(F.col("similarity") >= similarity)
    scored = scored.select("doc", "start", "length", "item", "similarity")
    for size in range(1, SHINGLE):
        brief = every.where(F.size("words") == size).dropDuplicates(["item"]).select("item", _shingles(F.col("words"), size)[0].alias("shingle"))
        if not brief.isEmpty():
            whole = texts.select("doc", F.posexplode(_runs("text", size)).alias("start", "shingle")).join(brief, "shingle")
            scored = scored.union(whole.select("doc", "start", F.lit(size).alias("length"), "item", F.lit(1.0).alias("similarity")))
    best = scored.groupBy("doc.id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "length")).alias("b"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("b.back")).alias("start_word"), F.col("b.length").alias("n_words"), F.col("b.similarity").alias("similarity"))
