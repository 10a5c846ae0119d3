"""Severity of toxic language, by ordinal regression on sparse word features.

The chance that a text reaches grade k is the logistic function of its score less the k-th
threshold; all grades share the score's weights.  The expected severity is the sum of these
chances.  Features are words and word beginnings that come up far more in toxic texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredlake.llm.samples import WORDS, WordTotals, labelled_texts, small_batches
from shredlake.workspace import freeze

GRADES = 3


@dataclass
class SeverityModel:
    """Weights of features and ascending thresholds of the grades from 1 on."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: np.ndarray = field(default_factory=lambda: np.full(GRADES, np.inf))

    def chances(self, score: np.ndarray) -> np.ndarray:
        """Chance of reaching each grade, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -500, 500)))


def _features(word: str) -> list[str]:
    """A word itself and its beginnings of four to eight letters."""
    return [word + " ", *(word[:k] for k in range(4, min(len(word), 8) + 1))]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(*(c.to_pylist() for c in batch.columns)):
            counts[bool(label)].update({f for w in set(WORDS.findall((text or "").lower())) for f in _features(w)})
    # What no toxic text of this task has may still be in another's.
    rows = [(f, counts[1][f], counts[0][f]) for f in counts[0].keys() | counts[1].keys()]
    for at in range(0, len(rows), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[at : at + 50_000])], ["feature", "toxic", "clean"])


def _held_features(chosen: dict[str, int]):
    """Per labelled text the chosen features of its distinct words, once per word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = (c.to_pylist() for c in batch.columns)
            found = [[chosen[f] for w in set(WORDS.findall((t or "").lower())) for f in _features(w) if f in chosen] for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array([int(bool(x)) for x in labels], pa.int32())], ["held", "toxic"])

    return run


def severity_grades(toxic: np.ndarray, markers: np.ndarray) -> np.ndarray:
    """Grades 0 to 3: clean texts 0, toxic ones by thirds of their number of marker features."""
    if not toxic.any():
        return np.zeros(len(toxic), dtype=int)
    cuts = np.quantile(markers[toxic > 0], [1 / 3, 2 / 3])
    return np.where(toxic > 0, 1 + (markers > cuts[0]) + (markers > cuts[1]), 0)


def fit_ordinal(x: np.ndarray, grades: np.ndarray, times: np.ndarray, top: int = GRADES, steps: int = 600, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of a cumulative-link model, by gradient steps.

    Each row counts ``times`` times.  The loss adds up the logistic losses of 'grade is at least k' for every k.
    """
    share = (times / times.sum())[:, None]
    reached = grades[:, None] >= np.arange(1, top + 1)
    params = np.concatenate((np.full(x.shape[1], 1.0), np.arange(1.0, top + 1)))
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, thresholds = params[:-top], params[-top:]
        error = 1 / (1 + np.exp(np.clip(thresholds - (x @ weights)[:, None], -50, 50))) - reached
        error *= share
        grad = np.concatenate((x.T @ error.sum(axis=1) + penalty * weights, -error.sum(axis=0)))
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        params -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        params[-top:] = np.maximum.accumulate(params[-top:])
    return params[:-top], params[-top:]


def fit_severity(documents: DataFrame, labels: DataFrame, sample: int = 16_000, features: int = 600) -> SeverityModel:
    """Learn from the texts of at most ``sample`` rows of ``labels`` (doc_id, label: toxic or not).

    At most ``features`` features are used: those that at least three toxic texts have and that
    are at least ten times as common among toxic texts.  Without any, no text is toxic.
    """
    small_batches(documents.sparkSession)
    texts = freeze(labelled_texts(documents, labels, sample))
    counts = texts.mapInArrow(_count_features, "feature string, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sizes = texts.groupBy().agg(F.count_if(F.col("label") != 0).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).first()
    lift = (F.col("toxic") / max(1, sizes["toxic"])) / ((F.col("clean") + 0.5) / max(1, sizes["clean"]))
    best = counts.where((F.col("toxic") >= 3) & (lift >= 10)).orderBy(F.desc("toxic"), "feature").limit(features).collect()
    chosen = {r["feature"]: k for k, r in enumerate(best)}
    if not chosen:
        return SeverityModel()
    held = texts.mapInArrow(_held_features(chosen), "held array<int>, toxic int").toPandas()
    held["grade"] = severity_grades(held["toxic"].to_numpy(), held["held"].map(len).to_numpy())
    # Most texts hold no feature; those of one grade become one row.
    bare = held["held"].map(len) == 0
    empty = held[bare].groupby("grade").size()
    rows = held[~bare]
    x = np.zeros((len(rows) + len(empty), len(chosen)))
    for row, found in zip(x, rows["held"]):
        np.add.at(row, np.asarray(found, dtype=int), 1)
    grades, times = np.concatenate((rows["grade"], empty.index)), np.concatenate((np.ones(len(rows)), empty))
    weights, thresholds = fit_ordinal(x, grades, times)
    return SeverityModel({f: float(weights[k]) for f, k in chosen.items()}, thresholds)


def predict_severity(documents: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """Add severity (expected grade, 0 to 3), grade (the likeliest) and toxic (0 or 1).

    A text is toxic if it more likely than not reaches grade 1.  A null text or one without
    words is scored as one without features.  Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text_col)
    names = ["severity", "grade", "toxic"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        totals = WordTotals(1, lambda w: np.array([sum(model.weights.get(f, 0.0) for f in _features(w))]))
        for batch in batches:
            score = np.array([totals.total(set(WORDS.findall((t.as_py() or "").lower())))[0] for t in batch.column(place)], dtype=float)
            reach = model.chances(score)
            exact = np.hstack((np.ones((len(score), 1)), reach)) - np.hstack((reach, np.zeros((len(score), 1))))
            new = [pa.array(reach.sum(axis=1)), pa.array(exact.argmax(axis=1).astype(np.int32)), pa.array((reach[:, 0] >= 0.5).astype(np.int32))]
            kept = [k for k in range(batch.num_columns) if batch.schema.names[k] not in names]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), *new], [*(batch.schema.names[k] for k in kept), *names])

    schema = documents.drop(*names).schema.add("severity", "double").add("grade", "integer").add("toxic", "integer")
    return documents.mapInArrow(run, schema)
