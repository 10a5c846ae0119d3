"""The language of whole texts, by words first and character n-grams for unseen words.

A known word counts with its log frequency in each language.  An unseen word is read from left
to right by the longest known n-gram at each place, down to single characters.  Scripts without
spaces have runs of letters of any length; these are cut into pieces that count as words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shredlake.llm.samples import WordTotals, labelled_texts, small_batches

_WORDS = re.compile(r"[^\W\d_]{1,30}")

_LONGEST = 5
_LANGUAGES = 500  # languages that can be learnt with a full sample
_SHARPNESS = 8.0  # words whose evidence counts for the score, whatever the text's length


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def row(self, word: str) -> np.ndarray:
        """Log frequency of a word in each language."""
        known = self.words.get(word)
        if known is not None:
            return known
        text, at, total, steps = f" {word} ", 0, np.zeros(len(self.languages)), 0
        while at < len(text):
            for size in range(min(_LONGEST, len(text) - at), 0, -1):
                found = self.grams.get(text[at : at + size])
                if found is not None:
                    total, steps = total + found, steps + 1
                    break
            at += size
        return total / max(1, steps)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for text, label in zip(*(c.to_pylist() for c in batch.columns)):
            counts[label].update(_WORDS.findall((text or "").lower()))
    rows = [(label, word, n) for label, words in counts.items() for word, n in words.items()]
    for at in range(0, len(rows), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[at : at + 50_000])], ["label", "word", "n"])


def _log_shares(counts: dict[str, np.ndarray], least: int) -> dict[str, np.ndarray]:
    if not counts:
        return {}
    total = sum(counts.values())
    return {k: np.log((n + 0.1) / (total + 0.1 * len(counts))) for k, n in counts.items() if n.sum() >= least}


def fit_languages(documents: DataFrame, labels: DataFrame, sample: int = 2_000, vocabulary: int = 20_000) -> LanguageModel:
    """Learn from the texts of at most ``sample`` rows of ``labels`` (doc_id, label) per language.

    The ``vocabulary`` most frequent words of each language are kept, so a rare language is learnt
    from all that there is of it.
    """
    small_batches(documents.sparkSession)
    within = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labels.where(F.col("label").isNotNull()).withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= sample)
    counted = labelled_texts(documents, chosen, sample * _LANGUAGES).mapInArrow(_count_words, "label string, word string, n long")
    common = Window.partitionBy("label").orderBy(F.desc("n"), "word")
    words = counted.groupBy("label", "word").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(common))
    top = words.where(F.col("rank") <= vocabulary).toPandas()
    languages = sorted(top["label"].unique())
    place = {language: k for k, language in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for label, word, n in zip(top["label"], top["word"], top["n"]):
        words[word][place[label]] += n
        text = f" {word} "
        for size in range(1, _LONGEST + 1):
            for at in range(len(text) - size + 1):
                grams[text[at : at + size]][place[label]] += 1 + np.log(n)
    return LanguageModel(languages, _log_shares(words, 3), _log_shares(grams, 3))


def predict_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to ``documents``.

    A text that is null or has no letter is ``und`` with score 0; so is any text if the model
    has no language.  Equal scores go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text_col)
    made = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        totals = WordTotals(len(model.languages), model.row)
        for batch in batches:
            found = []
            for value in batch.column(place):
                text = value.as_py() or ""
                if not model.languages or not any(map(str.isalpha, text)):
                    found.append(("und", 0.0))
                    continue
                words = _WORDS.findall(text.lower())
                mean = totals.total(words) / max(1, len(words)) * min(_SHARPNESS, len(words))
                share = np.exp(mean - mean.max())
                found.append((model.languages[int(mean.argmax())], float(1 / share.sum())))
            new = [pa.array([f[k] for f in found], t) for k, t in enumerate(made.types)]
            kept = [k for k in range(batch.num_columns) if batch.schema.names[k] not in made.names]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), *new], [*(batch.schema.names[k] for k in kept), *made.names])

    schema = documents.drop(*made.names).schema.add("lang_pred", "string").add("score", "double")
    return documents.mapInArrow(run, schema)
