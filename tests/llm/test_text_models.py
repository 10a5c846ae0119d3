"""Models against held-out rows, on made-up texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from shredlake.llm.language_id import fit_languages, predict_languages
from shredlake.llm.quality_ranking import fit_quality, score_quality, text_features
from shredlake.llm.samples import held_out
from shredlake.llm.toxicity import fit_ordinal, fit_severity, predict_severity
from shredlake.llm.transcripts import fit_roles, recover_turns

ODD = [(9001, None), (9002, ""), (9003, "12 ... ²"), (9004, "ab " * 50_000)]


def texts(kinds, n=300):
    """Texts of each kind from its own syllables."""
    rng = random.Random(6)
    word = lambda parts: "".join(rng.choice(parts) for _ in range(rng.randint(1, 4)))
    return [(k, " ".join(word(kinds[k % len(kinds)]) for _ in range(rng.randint(5, 80))), k % len(kinds)) for k in range(n)]


def test_languages(spark):
    rows = texts([["the", "ing", "er", "th"], ["der", "ung", "sch", "ß"], ["ción", "ado", "el", "ñ"]])
    table = spark.createDataFrame([*rows, *((*r, None) for r in ODD)], "doc_id long, text string, lang string")
    labels = table.where(~held_out("doc_id")).select("doc_id", F.col("lang").alias("label"))
    found = {r["doc_id"]: r for r in predict_languages(table.withColumn("score", F.lit("x")), fit_languages(table, labels)).collect()}
    unseen = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert len(unseen) > 40
    assert np.mean([found[k]["lang_pred"] == str(lang) for k, _, lang in unseen]) > 0.97
    assert [found[k]["lang_pred"] for k in (9001, 9002, 9003)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = predict_languages(table, fit_languages(table, labels.limit(0))).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_rare_languages_and_scripts_without_spaces(spark):
    rng = random.Random(4)
    run = lambda letters: "".join(rng.choice(letters) for _ in range(400))
    rows = texts([["the", "ing", "er", "th"]], 600)
    rows = [(k, t, "common") for k, t, _ in rows] + [(1000 + k, t, "rare") for k, t, _ in texts([["qa", "vu", "zo"]], 20)]
    rows += [(2000 + k, run("天地玄黃宇宙洪荒"), "han") for k in range(20)] + [(3000 + k, run("あいうえおかきく"), "kana") for k in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = table.where(~held_out("doc_id")).select("doc_id", F.col("lang").alias("label"))
    found = predict_languages(table, fit_languages(table, labels, vocabulary=300)).where(held_out("doc_id")).collect()
    assert {r["lang"] for r in found} == {"common", "rare", "han", "kana"}
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.5 for r in found)


def test_quality(spark):
    rng = random.Random(8)
    rows = [(k, t if k % 3 else " ".join(w.upper() + rng.choice(["!!", "", "|"]) for w in t.split()), int(k % 3 > 0)) for k, t, _ in texts([["the", "ing", "er", "th"]], 400)]
    table = spark.createDataFrame([*rows, *((*r, None) for r in ODD)], "doc_id long, text string, good int")
    labels = table.where(~held_out("doc_id")).select("doc_id", F.col("good").alias("label"))
    found = score_quality(table, fit_quality(table, labels)).where(held_out("doc_id") & F.col("good").isNotNull()).collect()
    assert np.mean([r["predicted"] == r["good"] for r in found]) > 0.95
    same = score_quality(table, fit_quality(table, labels.limit(0)))
    assert same.where("score < 0 or score > 1 or score is null").count() == 0


def test_quality_learns_from_every_label(spark):
    table = spark.range(13_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.repeat(F.lit("!"), (F.col("id") % 7).cast("int"))).alias("text"))
    labels = table.select("doc_id", (F.col("doc_id") != 12_345).cast("int").alias("label"))
    model = fit_quality(table, labels)
    features = text_features([b"word " + b"!" * (k % 7) for k in range(13_000)])
    assert np.allclose(model.center, features.mean(axis=0)) and np.allclose(model.scale, features.std(axis=0) + 1e-6, atol=1e-5)
    # The only poor text is among those that are learnt from.
    assert np.abs(model.weights).max() > 0


def test_severity(spark):
    # The "insults" are made-up words.
    rng = random.Random(9)
    rows = []
    for k, t, _ in texts([["the", "ing", "er", "th"]], 600):
        bad = k % 4 == 0
        words = t.split()
        for _ in range(rng.choice([1, 3, 9]) if bad else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["grumpfle", "zonkwit", "blarghead"]))
        rows.append((k, " ".join(words), int(bad)))
    table = spark.createDataFrame([*rows, *((*r, None) for r in ODD)], "doc_id long, text string, bad int")
    labels = table.where(~held_out("doc_id")).select("doc_id", F.col("bad").alias("label"))
    found = predict_severity(table, fit_severity(table, labels)).collect()
    assert np.mean([r["toxic"] == r["bad"] for r in found if r["bad"] is not None]) > 0.98
    assert all(r["toxic"] == 0 for r in found if r["bad"] is None)
    few, many = (np.mean([r["severity"] for r in found if r["bad"] and lo <= sum(w[:4] in ("grum", "zonk", "blar") for w in r["text"].split()) <= hi]) for lo, hi in ((1, 1), (9, 9)))
    assert few + 0.5 < many
    assert predict_severity(table, fit_severity(table, labels.where("label = 0"))).where("toxic = 1").count() == 0


def test_ordinal_thresholds_ascend():
    x = np.arange(0, 4, 0.1)[:, None]
    weights, thresholds = fit_ordinal(x, x[:, 0].astype(int), np.ones(len(x)))
    assert weights[0] > 0
    assert (np.diff(thresholds) > 0).all()


def test_turns_are_the_same_in_blocks_of_any_size(spark):
    # A made-up conversation in which some lines lack their marker.
    rng = random.Random(2)
    lines = []
    for conversation in range(30):
        line = 0
        for turn in range(rng.randint(1, 8)):
            role = "assistant" if turn % 2 else "user"
            for part in range(rng.randint(1, 4)):
                text = ("What is it?" if role == "user" else "It is a long answer " * 6) if part == 0 else "and so on"
                marker = {"user": "User: ", "assistant": "Bot> "}[role] if part == 0 and rng.random() > 0.1 else ""
                lines.append((conversation, line, marker + text, role, part == 0))
                line += 1
    table = spark.createDataFrame([*lines, *lines[:5]], "conversation long, line long, text string, role string, first boolean")
    model = fit_roles(table.dropDuplicates(["conversation", "line"]))
    whole, blocks = (sorted(map(tuple, recover_turns(table, model, span=span).collect())) for span in (1_000, 3))
    assert whole == blocks
    starts = {(c, k): role for c, k, _, role, first in lines if first}
    found = {(r[0], r[1]): r[2] for r in whole}
    assert np.mean([found.get(k) == role for k, role in starts.items()]) > 0.9
    assert all(r[4] == f"<|{r[2]}|>\n{r[3]}\n<|end|>" and not r[3].startswith(("User:", "Bot>")) for r in whole)
    assert recover_turns(table.limit(0), model).count() == 0
