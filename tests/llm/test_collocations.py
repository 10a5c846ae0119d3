"""Phrases against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from shredlake.llm import collocations
from shredlake.llm.collocations import mine_collocations

SCHEMA = "text string, lang string, phrase string, prefix long"


def expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    longer[p[k : k + size]] = max(longer[p[k : k + size]], a)
        kept = []
        for p, a in phrases.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def test_equals_counting_all_phrases(spark):
    rng = random.Random(2)
    words = ["the", "The", "of", "é", "x\x00y", "New", "york", "city", "a", "b", "\xa0"]
    fixed = ["new york city hall", "one two three four five six"]
    rows = [(None, "en"), ("", "en"), (" \t", None), ("alone", "rare"), ("a a a a a a a a", "en"), ("...;;", "en")]
    for _ in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.1 else rng.choice(words) for _ in range(rng.choice([3, 20, 60]))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "de", None, "und"])))
    rows.append(("word " * 60_000, "long"))
    table = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA).repartition(3)
    for least, top in ((30, 2000), (5, 40)):
        got = mine_collocations(table, least=least, top=top)
        assert sorted(map(tuple, got.collect())) == sorted(expected(rows, least, top))


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counter_adds_up_texts():
    counter = collocations._Counter((0,), None)
    for text in (b"a b a", b"A, b"):
        counter.add("en", text)
    stripes = [row for batch in counter.stripes() for row in batch.to_pylist()]
    assert {word: n for row in stripes for word, n in zip(row["next"].split(" "), row["n"])} == {"a": 3, "b": 2}


def test_rare_phrases_are_not_shuffled_by_their_words(spark):
    rows = [(f"common pair. rare w{k} x{k}", "en") for k in range(40)]
    texts = spark.createDataFrame(rows, "text string, lang string").select("lang", "text")
    known = collocations._Known(20)
    frequent = collocations._frequent_slots(texts, (1,), known, 30)
    counter = collocations._Counter((1,), collocations._Known(20, {1: frequent}))
    for text, lang in rows:
        counter.add(lang, text.encode())
    assert [(row["prefix"], row["next"], row["n"]) for batch in counter.stripes() for row in batch.to_pylist()] == [("common", "pair", [40])]
