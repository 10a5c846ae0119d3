"""Phrases whose words belong together, mined from counters of next words.

Every prefix keys a stripe: a counter of the words that follow it.  Tasks count stripes over a
piece of text, stripes of one prefix are merged element by element, and the merged table answers
everything: how often a phrase occurs, how often its parts do, and how often the most frequent
phrase around it does.

Most phrases of a text are rare, and shuffling them all would take many times the text's own
size.  So phrases are first counted by a hash of a few bits, their slot in a sketch, of which a
shuffled entry takes one or two bytes.  Only phrases whose slot is frequent are then counted by
their words: where the sketch errs, a phrase is counted in vain, but none is lost.  As a phrase can
only be frequent if the phrases in it are, the sketch of pairs also thins out longer phrases.
Stripes of very common prefixes are cut up by next word, so that none is merged in a single task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shredlake.workspace import freeze, stored

LONGEST = 4
_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(_ENDS + bytes(range(65, 91)), b"." * len(_ENDS) + bytes(range(97, 123)))
_PIECE = 1 << 22  # words counted at once
_PART_BITS = 16  # a sketch is summed in parts of so many slots
_MOST_BITS = 30
_SHARE = 1000  # a prefix with more than this part of a language's words is very common
_CUTS = 1 << 10  # parts of a language's phrases, by prefix, or by next word after very common ones
# The phrases of a cut are shuffled as one row, with their prefixes in one text and their next words
# in another: words have no spaces, and no phrase has a full stop.
_STRIPES = "lang string, cut int, prefix string, next string, n array<int>"
_SKETCH = "part int, gaps binary, n binary"


def _hash(text: bytes) -> int:
    return xxh64_intdigest(text, 42)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as all their lowest bytes, then all second ones and so on: mostly zeros, which compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _of_planes(planes: bytes, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(dtype).ravel()


@dataclass(frozen=True)
class _Known:
    """What tasks know of the whole text."""

    bits: int  # a sketch has 2 ** bits slots
    frequent: dict[int, np.ndarray] = field(default_factory=dict)  # by width of the prefix: a bit for each slot
    common: dict[str, list[str]] = field(default_factory=dict)  # very common prefixes of each language


class _Counter:
    """Counts phrases over pieces of text, for prefixes of some numbers of words."""

    def __init__(self, widths: tuple[int, ...], known: _Known | None):
        self.widths, self.known = widths, known
        self.clear()

    def clear(self) -> None:
        self.ids: defaultdict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.ids[b"."]
        self.texts: dict[str, list[np.ndarray]] = {}
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        ids = self.ids
        words = text.translate(_FOLD).replace(b".", b" . ").split()
        self.texts.setdefault(lang, []).append(np.array([ids[w] for w in words] + [0], dtype=np.int32))
        self.size += len(words) + 1

    def _pieces(self) -> Iterator[tuple[str, np.ndarray]]:
        """Each language's text as numbers of words, 0 between pieces that no phrase crosses."""
        words = list(self.ids)
        self.names = pa.array(words, pa.binary()).cast(pa.string())
        self.hashes = np.fromiter(map(_hash, words), dtype=np.uint64, count=len(words))
        for lang, texts in self.texts.items():
            yield lang, np.concatenate(texts)
        self.clear()

    def _phrases(self, lang: str, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By width of the prefix, from 1 on: where phrases start that may be frequent, and their slots."""
        live = np.flatnonzero(text)
        mixed = self.hashes[text[live]] ^ np.uint64(_hash(lang.encode()))
        for width in range(1, self.widths[-1] + 1):
            # A phrase consists of two that are one word shorter, the second starting a word later.
            starts = np.zeros(len(text), dtype=bool)
            starts[live] = True
            both = starts[live + 1]
            live, mixed = live[both], mixed[both]
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + self.hashes[text[live + width]]
            slots = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - self.known.bits)).view(np.int64)
            if width in self.known.frequent:
                frequent = (self.known.frequent[width][slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
                live, mixed, slots = live[frequent], mixed[frequent], slots[frequent]
            yield width, live, slots

    def sketch(self) -> Iterator[pa.RecordBatch]:
        """How many phrases fall into each slot: the gaps between slots that have any, and their numbers."""
        found = [slots for lang, text in self._pieces() for width, _, slots in self._phrases(lang, text) if width in self.widths]
        slots, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
        parts, starts = np.unique(slots >> _PART_BITS, return_index=True)
        ends = np.append(starts, len(slots))[1:]
        inside, counts = slots & (1 << _PART_BITS) - 1, counts.astype("<u4")
        gaps = [_planes(np.diff(inside[a:b], prepend=0).astype("<u2")) for a, b in zip(starts, ends)]
        numbers = [_planes(counts[a:b]) for a, b in zip(starts, ends)]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(gaps, pa.binary()), pa.array(numbers, pa.binary())], ["part", "gaps", "n"])

    def stripes(self) -> Iterator[pa.RecordBatch]:
        for lang, text in self._pieces():
            if self.widths == (0,):
                counts = np.bincount(text)
                counts[0] = 0
                words = np.flatnonzero(counts)
                yield self._rows(lang, [words], counts[words])
                continue
            prefix = text.astype(np.int64)
            for width, live, _ in self._phrases(lang, text):
                key = prefix[live] * len(self.names) + text[live + width]
                _, first, inverse, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                if width in self.widths:
                    yield self._rows(lang, [text[live[first] + k] for k in range(width + 1)], counts)
                prefix[live] = inverse

    def _rows(self, lang: str, phrases: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        """Phrases, given by their first words, second words and so on, with those of one cut in a row."""
        *before, following = phrases
        prefixes, mixed = pa.array([""] * len(counts), pa.string()), self.hashes[following]
        if before:
            prefixes = pc.binary_join_element_wise(*(self.names.take(pa.array(words)) for words in before), " ")
            common = pc.is_in(prefixes, value_set=pa.array(self.known.common.get(lang, []), pa.string())).to_numpy(zero_copy_only=False)
            mixed = np.where(common, mixed, sum(self.hashes[words] << np.uint64(k) for k, words in enumerate(before)))
        cuts = mixed % np.uint64(_CUTS)
        order = np.argsort(cuts, kind="stable")  # phrases of one prefix stay together
        cuts, starts = np.unique(cuts[order], return_index=True)
        offsets = pa.array(np.append(starts, len(counts)), pa.int32())

        def joined(values: pa.Array, separator: str) -> pa.Array:
            return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)

        words, numbers = self.names.take(pa.array(following[order])), pa.array(counts[order], pa.int32())
        columns = [pa.array([lang] * len(cuts), pa.string()), pa.array(cuts.astype(np.int32)), joined(prefixes.take(pa.array(order)), "."), joined(words, " "), pa.ListArray.from_arrays(offsets, numbers)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "cut", "prefix", "next", "n"])


def _counted(texts: DataFrame, widths: tuple[int, ...], known: Broadcast | None, count: Callable[[_Counter], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``count`` makes of every piece of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(widths, known.value if known else None)
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                counter.add(lang.as_py(), text.as_py())
                if counter.size >= _PIECE:
                    yield from count(counter)
        yield from count(counter)

    return texts.mapInArrow(run, schema)


def _merged(texts: DataFrame, widths: tuple[int, ...], known: Broadcast | None, least: int) -> DataFrame:
    """(lang, prefix, next, n) of the frequent phrases with prefixes of ``widths`` words."""
    stripes = _counted(texts, widths, known, _Counter.stripes, _STRIPES).repartition("lang", "cut")
    phrases = F.arrays_zip(F.split("prefix", r"\.").alias("prefix"), F.split("next", " ").alias("next"), F.col("n"))
    entries = stripes.select("lang", "cut", F.inline(phrases)).groupBy("lang", "cut", "prefix", "next")
    return entries.agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("cut")


def _frequent_slots(texts: DataFrame, widths: tuple[int, ...], known: _Known, least: int) -> np.ndarray:
    """A bit for each slot of a sketch: whether ``least`` phrases with prefixes of ``widths`` words fall into it."""

    def total(part: pa.Table) -> pa.Table:
        sums = np.zeros(1 << _PART_BITS, dtype=np.int64)
        for gaps, counts in zip(part["gaps"], part["n"]):
            sums[np.cumsum(_of_planes(gaps.as_py(), "<u2"), dtype=np.int64)] += _of_planes(counts.as_py(), "<u4")
        frequent = np.packbits(sums >= least, bitorder="little").tobytes()
        return pa.table({"part": part["part"][:1], "frequent": pa.array([frequent], pa.binary())})

    shared = texts.sparkSession.sparkContext.broadcast(known)
    parts = _counted(texts, widths, shared, _Counter.sketch, _SKETCH).groupBy("part").applyInArrow(total, "part int, frequent binary")
    slots = np.zeros((1 << known.bits - _PART_BITS, 1 << _PART_BITS - 3), dtype=np.uint8)
    for part, frequent in parts.collect():
        slots[part] = np.frombuffer(frequent, np.uint8)
    return slots.ravel()


def _common(phrases: DataFrame, totals: DataFrame) -> dict[str, list[str]]:
    """The very common phrases of each language: at most _SHARE of one length can have so large a share."""
    common: dict[str, list[str]] = {}
    for lang, phrase in phrases.join(totals, "lang").where(F.col("n") > F.col("total") / _SHARE).select("lang", _phrase()).collect():
        common.setdefault(lang, []).append(phrase)
    return common


def _phrase() -> Column:
    return F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))


def _scored(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) by the lowest-scoring cut of each phrase of several words."""
    counts = phrases.select("lang", "phrase", "a")
    words = F.split("phrase", " ")
    cuts = counts.select("lang", "phrase", "a", words.alias("words"), F.posexplode(words).alias("k", "word")).where("k > 0")
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    # Decimals, as the products may pass 64 bits.
    score = F.expr("cast(floor(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)) as long)")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, subsumed_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut at ``. , ; : ! ?`` and line ends, and into words at spaces and tabs; A to Z count
    as lower case.  ``a`` is how often the phrase occurs, at least ``least``.  Cut in two, its
    parts occur ``l`` and ``r`` times; the score is two million times a / (l + r), rounded down,
    of the cut where it is lowest (the first of equal ones).  ``n`` counts the language's words.
    A phrase inside a longer one with at least ``subsumed_percent`` of its occurrences is left out.
    Ties in score go to the more frequent phrase, then to the smaller one in UTF-8 bytes.  A null
    language is ``und``, a null text empty.  Other columns are ignored.  No texts, no rows.
    """
    texts = documents.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = stored(_merged(texts, (0,), None, 1))
    totals = freeze(words.groupBy("lang").agg(F.sum("n").alias("total")))
    levels = [words.where(F.col("n") >= least)]
    # With a slot for every two to four words, rare phrases hardly ever fill one together.
    size = totals.agg(F.sum("total")).first()[0] or 0
    known = _Known(min(max((size // 4).bit_length(), _PART_BITS), _MOST_BITS))
    for widths in ((1,), tuple(range(2, LONGEST))):
        slots = _frequent_slots(texts, widths, known, least)
        known = _Known(known.bits, known.frequent | dict.fromkeys(widths, slots), _common(levels[-1], totals))
        levels.append(stored(_merged(texts, widths, texts.sparkSession.sparkContext.broadcast(known), least)))
    table = levels[0].union(levels[1]).union(levels[2])
    phrases = freeze(table.select("lang", _phrase().alias("phrase"), F.col("n").alias("a"), "prefix"))

    # The phrases one word longer, to either side: a longer one around them is no more frequent.
    inner = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    around = phrases.where("prefix <> ''").select("lang", F.explode(F.array("prefix", inner)).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = _scored(phrases).join(around, ["lang", "phrase"], "left")
    share = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {subsumed_percent} * cast(a as decimal(20, 0))")
    kept = kept.where(~F.coalesce(share, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
