"""Bounded samples of labelled rows for fitting models, and sums over words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand texts to Python in batches of at most ``rows`` in this session.

    Texts are long: the default of 10,000 rows holds several copies of some 30 MB in every task.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def held_out(id_col: str) -> Column:
    """Whether a row is kept from all learning: the checksum of its id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of at most ``limit`` rows of ``labels`` (id_col, label), chosen by a hash of the id.

    Only the chosen ids, bounded by ``limit``, are broadcast; the texts aren't shuffled.
    """
    chosen = labels.where(F.col("label").isNotNull()).select(id_col, "label").orderBy(F.xxhash64(id_col), "label").limit(limit)
    return documents.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label")


class WordTotals:
    """Sums, over the words of a text, of a row of numbers per word.

    ``row_of`` is called once per word and process while at most ``limit`` words are held.
    """

    def __init__(self, width: int, row_of: Callable[[str], np.ndarray], limit: int = 300_000):
        self.width, self.row_of, self.limit = width, row_of, limit
        self._clear()

    def _clear(self) -> None:
        self.rows = np.zeros((1 << 12, self.width))
        self.at: dict[str, int] = {}

    def _add(self, word: str) -> int:
        k = len(self.at)
        if k == len(self.rows):
            self.rows = np.concatenate((self.rows, np.zeros_like(self.rows)))
        self.rows[k] = self.row_of(word)
        self.at[word] = k
        return k

    def total(self, words: Iterable[str]) -> np.ndarray:
        if len(self.at) > self.limit:
            self._clear()
        at = self.at
        found = [at[w] if w in at else self._add(w) for w in words]
        return self.rows[found].sum(axis=0) if found else np.zeros(self.width)
