"""Quality of whole texts, learnt from pairs in which one text is preferred.

A Bradley-Terry model: the chance that one text beats another is the logistic function of the
difference of their scores, and a score is a weighted sum of the text's features.  The scores'
quantile at the share of poor texts becomes the threshold between poor and good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shredlake.llm.samples import small_batches
from shredlake.llm.word_hashes import word_hashes
from shredlake.operators.keys import assign_ids
from shredlake.workspace import freeze

GOOD = 0.7  # score of a text exactly at the threshold
_GROUP = 16  # texts of one kind that are paired with the same ones of the other
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row per text: how common signs, capitals, digits, spaces and repeats are in it."""
    rows = []
    for text, words in zip(texts, word_hashes(texts)):
        text = text or b""
        counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
        size, n = max(1, len(text)), max(1, len(words))
        groups = [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum(), counts[10], counts[32]]
        shares = np.concatenate((counts[_SIGNS], groups)) / size
        lines = [x for x in text.split(b"\n") if x]
        pairs = words[1:] * np.uint64(3) + words[:-1]
        distinct = [len(np.unique(words)) / n, len(np.unique(pairs)) / max(1, len(pairs)), len(set(lines)) / max(1, len(lines))]
        rows.append(np.concatenate((np.log1p(200 * shares), distinct, [np.log1p(len(words)), size / n / 10 if len(words) else 0, float(not len(words))])))
    return np.array(rows, dtype=np.float64).reshape(len(texts), len(_SIGNS) + 12)


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.center) / self.scale, -6, 6)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.standard(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, rising with the raw score; the threshold is at 0.7."""
        return 1 / (1 + np.exp(-np.clip((self.raw(x) - self.threshold) / self.spread + np.log(GOOD / (1 - GOOD)), -50, 50)))


def _vectors(lists: pa.ListArray, width: int) -> list[np.ndarray]:
    """The numbers of each list as rows of ``width``."""
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    return [values[a:b].reshape(-1, width) for a, b in zip(ends, ends[1:])]


def _total(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all rows; each task returns one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    return sum(np.array(r["total"]) for r in rows.mapInArrow(run, "total array<double>").collect())


def _rivals(rows: DataFrame, counts: dict[bool, int]) -> DataFrame:
    """Groups of good and poor texts to pair with each other: (better, worse), their features in a row.

    Every text is in a group.  A group has at most ``_GROUP`` texts of each kind; if one kind has
    fewer texts than there are groups, its texts are in several.
    """
    groups = -(-max(counts.values()) // _GROUP)
    step = F.when(F.col("good"), min(groups, counts[True])).otherwise(min(groups, counts[False]))
    dealt = rows.select("good", "x", F.explode(F.sequence(F.col("at") % step, F.lit(groups - 1).cast("long"), step.cast("long"))).alias("group"))
    sides = {"better": F.col("good"), "worse": ~F.col("good")}
    return dealt.groupBy("group").agg(*(F.flatten(F.collect_list(F.when(side, F.col("x")))).alias(name) for name, side in sides.items())).drop("group").coalesce(1 + groups // 256)


def fit_preferences(rows: DataFrame, width: int, penalty: float = 1e-3) -> QualityModel:
    """Fit the weights on pairs of one good and one poor text, by Newton steps over all pairs.

    ``rows`` holds id, good (boolean) and the features x of every labelled text.  Each text is paired
    with several of the other kind.  With no pair to learn from, every text scores the same, at the
    threshold.
    """
    # Dealt out by a hash of the id, so that a group isn't made of neighbours.
    rows = assign_ids(rows, ["good", F.xxhash64("id"), "id"], "at")
    counts = {False: 0, True: 0} | dict(rows.groupBy("good").count().collect())
    n = sum(counts.values())
    model = QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 1.0)
    if not n:
        return model

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = np.concatenate(_vectors(batch.column(0), width))
        return np.concatenate((x.sum(axis=0), (x * x).sum(axis=0)))

    mean, square = _total(rows.select("x"), moments).reshape(2, width) / n
    model.center, model.scale = mean, np.sqrt(np.maximum(square - mean * mean, 0)) + 1e-6
    if not all(counts.values()):
        return model
    pairs = freeze(_rivals(rows, counts))

    def slopes(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((width + 2, width))
        for better, worse in zip(_vectors(batch.column(0), width), _vectors(batch.column(1), width)):
            d = (model.standard(better)[:, None] - model.standard(worse)).reshape(-1, width)
            p = 1 / (1 + np.exp(np.clip(d @ model.weights, -50, 50)))  # chance that the worse one wins
            total[0] += len(d)
            total[1] += d.T @ p
            total[2:] += (d * (p * (1 - p))[:, None]).T @ d
        return total.ravel()

    for _ in range(12):
        total = _total(pairs, slopes).reshape(width + 2, width)
        size = total[0, 0]
        change = np.linalg.solve(total[2:] / size + penalty * np.eye(width), total[1] / size - penalty * model.weights)
        model.weights = model.weights + change
        if np.abs(change).max() < 1e-4:
            break

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(np.concatenate(_vectors(batch.column(0), width))))], ["raw"])

    scores = rows.select("x").mapInArrow(raw, "raw double")
    threshold, spread = scores.agg(F.percentile_approx("raw", counts[False] / n, 1_000_000), F.stddev_pop("raw")).first()
    model.threshold, model.spread = float(threshold), float(spread) or 1.0
    return model


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = text_features(batch.column(0).cast(pa.binary()).to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(x), pa.list_(pa.float64()))], ["id", "x"])


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the texts of all rows of ``labels`` (doc_id, label: 1 good, 0 poor).

    Features are taken before labels are joined, so no text is shuffled.
    """
    small_batches(documents.sparkSession)
    known = labels.where(F.col("label").isNotNull()).select(F.col("doc_id").alias("id"), (F.col("label") > 0).alias("good"))
    texts = documents.select("text", F.col("doc_id").alias("id"))
    featured = texts.mapInArrow(_featured, texts.select("id").schema.add("x", T.ArrayType(T.DoubleType())))
    return fit_preferences(featured.join(known, "id"), text_features([b""]).shape[1])


def score_quality(documents: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add score (0 to 1, higher: more likely good) and predicted (1 from 0.7 on) to ``documents``.

    A null text is scored as an empty one.  Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text_col)
    names = ["score", "predicted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                score = shared.value.score(text_features(batch.column(place).cast(pa.binary()).to_pylist()))
                kept = [k for k in range(batch.num_columns) if batch.schema.names[k] not in names]
                new = [pa.array(score), pa.array((score >= GOOD).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), *new], [*(batch.schema.names[k] for k in kept), *names])

    return documents.mapInArrow(run, documents.drop(*names).schema.add("score", "double").add("predicted", "integer"))
