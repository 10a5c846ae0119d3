"""Keyed merges of payloads into a stored table, with the effect of applying them one by one.

Payloads arrive with an order (sent_at, payload_id).  Applied one at a time, each is either
rejected whole or merged: a stored key gets the payload's word when that word is non-NULL and
differs (ignoring case and trailing spaces); a missing key is inserted.  Nothing is deleted.

Rather than looping over payloads, the merge is computed set-wise:

* Rejections that depend only on the payload (body, NULL numbers or regions, a key given two
  words) are aggregations per payload.
* The one rule that depends on the table at the time (an element with a NULL word for a key
  not yet stored) is resolved as a fixpoint over the few contested keys: a key is stored at
  time t when it was stored initially or an accepted payload before t gave it a word.
  Starting from "every locally valid payload is accepted", payloads that break the rule are
  rejected and the first-supply times recomputed until nothing changes.  Dependencies point
  strictly back in time, so the fixpoint is the sequential result.
* The final word of a key is the word of the last accepted change: per key, the last
  comparison key, the time of the last differing word before it, and the first spelling
  after that time.  All of these are aggregations with map-side partial aggregation, so a
  hot key costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredlake.functions.text import match_key
from shredlake.operators.sequence import with_previous
from shredlake.workspace import freeze

REASON_BODY = "unparsable body"
REASON_REGION = "missing region"
REASON_NUMBER = "missing number"
REASON_CONFLICT = "conflicting numbers"
REASON_UNSTORED_NULL = "missing word"


def _t() -> Column:
    return F.struct("sent_at", "payload_id")


def judge_payloads(payloads: DataFrame, elements: DataFrame) -> DataFrame:
    """Payload-level rejection: one row per payload with ``reason`` (NULL when locally valid).

    ``payloads`` has payload_id, sent_at, ``parses`` and ``no_region`` (the payload itself names no
    region where it must, which counts even without elements); ``elements`` has payload_id, region,
    number and word (NULL-padded rows for empty sequences included).
    """
    per_key = elements.groupBy("payload_id", "number", match_key("region").alias("_rk")).agg(
        F.countDistinct(F.struct(match_key("word").alias("w"))).alias("_words")
    )
    per_payload = per_key.groupBy("payload_id").agg(
        F.max(F.col("number").isNull().cast("int")).alias("_null_number"),
        F.max(F.col("_rk").isNull().cast("int")).alias("_null_region"),
        F.max((F.col("_words") > 1).cast("int")).alias("_conflict"),
    )
    judged = payloads.join(per_payload, "payload_id", "left")
    reason = (
        F.when(~F.col("parses"), F.lit(REASON_BODY))
        .when(F.col("no_region") | (F.col("_null_region") == 1), F.lit(REASON_REGION))
        .when(F.col("_null_number") == 1, F.lit(REASON_NUMBER))
        .when(F.col("_conflict") == 1, F.lit(REASON_CONFLICT))
    )
    return judged.select("payload_id", "sent_at", reason.alias("reason"))


def _events(elements: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per (locally valid payload, key): comparison keys, spellings and order."""
    valid = judged.where(F.col("reason").isNull()).select("payload_id", "sent_at")
    return (
        elements.join(valid, "payload_id")
        .groupBy("payload_id", "sent_at", "number", match_key("region").alias("rk"))
        .agg(
            F.min("region").alias("region"),
            F.min("word").alias("word"),
            F.max(match_key("word")).alias("wk"),
        )
        .withColumn("t", _t())
    )


def _state_rejections(events: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Payloads rejected because a NULL word names a key not yet stored at their time."""
    demands = events.where(F.col("wk").isNull()).join(stored_keys, ["number", "rk"], "left_anti").select(
        "payload_id", "t", "number", "rk"
    )
    demands = freeze(demands)
    if demands.isEmpty():
        return demands.select("payload_id")
    contested = demands.select("number", "rk").distinct()
    supplies = freeze(
        events.where(F.col("wk").isNotNull()).join(contested, ["number", "rk"], "left_semi").select("payload_id", "t", "number", "rk")
    )
    rejected = demands.limit(0).select("payload_id")
    while True:
        first = (
            supplies.join(rejected, "payload_id", "left_anti")
            .groupBy("number", "rk")
            .agg(F.min("t").alias("first_t"))
        )
        live = demands.join(rejected, "payload_id", "left_anti")
        bad = (
            live.join(first, ["number", "rk"], "left")
            .where(F.col("first_t").isNull() | (F.col("first_t") >= F.col("t")))
            .select("payload_id")
            .distinct()
        )
        bad = freeze(bad)
        if bad.isEmpty():
            return rejected
        rejected = freeze(rejected.unionByName(bad).distinct())


def _final_words(changes: DataFrame) -> DataFrame:
    """Per key: the last comparison key, whether an earlier word differed, and the spelling
    that started the final run of equal words; plus the first event's region spelling."""
    last = changes.groupBy("number", "rk").agg(
        F.max_by("wk", "t").alias("last_wk"),
        F.min_by("region", "t").alias("first_region"),
    )
    with_last = changes.join(last, ["number", "rk"])
    breaks = (
        with_last.where(F.col("wk") != F.col("last_wk")).groupBy("number", "rk").agg(F.max("t").alias("t_break"))
    )
    run = (
        with_last.join(breaks, ["number", "rk"], "left")
        .where((F.col("wk") == F.col("last_wk")) & (F.col("t_break").isNull() | (F.col("t") > F.col("t_break"))))
        .groupBy("number", "rk")
        .agg(F.min_by("word", "t").alias("run_word"), F.max(F.col("t_break").isNotNull()).alias("had_break"))
    )
    return last.join(run, ["number", "rk"])


def accepted_changes(stored: DataFrame, payloads: DataFrame, elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(words given by accepted payloads, rejected payloads with their reason).

    The first has one row per payload and key: number, rk (the region's comparison key), t (the
    payload's place in the order), region, word and wk (the word's comparison key).
    """
    elements = freeze(elements)
    judged = freeze(judge_payloads(payloads, elements))
    events = freeze(_events(elements, judged))
    stored_keys = stored.select("number", match_key("region").alias("rk")).distinct()
    state_rejected = _state_rejections(events, stored_keys)
    accepted = events.join(state_rejected, "payload_id", "left_anti")
    rejected = judged.where(F.col("reason").isNotNull()).select("payload_id", "reason").unionByName(
        state_rejected.select("payload_id", F.lit(REASON_UNSTORED_NULL).alias("reason"))
    )
    return accepted.where(F.col("wk").isNotNull()), rejected


def sequential_upsert(
    stored: DataFrame,
    payloads: DataFrame,
    elements: DataFrame,
    insert_only: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Merge payloads into ``stored`` (region, number, word) as if applied one at a time.

    Returns (table after the merge, rejected payloads with payload_id and reason).  With
    ``insert_only`` a stored key keeps its word and only unseen keys are inserted.
    """
    changes, rejected = accepted_changes(stored, payloads, elements)
    stored_k = stored.withColumn("rk", match_key("region")).withColumn("swk", match_key("word"))
    stored_keys = stored_k.select("number", "rk").distinct()
    finals = _final_words(changes)
    if insert_only:
        firsts = changes.groupBy("number", "rk").agg(F.min_by(F.struct("region", "word"), "t").alias("_first"))
        inserted = firsts.join(stored_keys, ["number", "rk"], "left_anti").select(
            F.col("_first.region").alias("region"), "number", F.col("_first.word").alias("word")
        )
        table = stored.select("region", "number", "word").unionByName(inserted)
    else:
        matched = stored_k.join(finals, ["number", "rk"], "left")
        keep = F.col("last_wk").isNull() | (~F.col("had_break") & (F.col("last_wk") == F.col("swk")))
        updated = matched.select("region", "number", F.when(keep, F.col("word")).otherwise(F.col("run_word")).alias("word"))
        inserted = finals.join(stored_keys, ["number", "rk"], "left_anti").select(
            F.col("first_region").alias("region"), "number", F.col("run_word").alias("word")
        )
        table = updated.unionByName(inserted)
    return table, rejected


def logged_upsert(stored: DataFrame, payloads: DataFrame, elements: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``sequential_upsert`` with a log: (table after the merge, changes, rejected payloads).

    A change is one row that a payload inserted or updated: payload_id, sent_at, region as
    stored, number, old_word (NULL for a new row) and new_word.  Applied in order to the stored
    table, the changes give the merged one.
    """
    changes, rejected = accepted_changes(stored, payloads, elements)
    columns = ["number", "rk", "t", "region", "word", "wk"]
    # The stored word comes before all payloads: its time is NULL.
    initial = stored.select("number", match_key("region").alias("rk"), F.lit(None).cast(changes.schema["t"].dataType).alias("t"), "region", "word", match_key("word").alias("wk"))
    keys = ["number", "rk"]
    told = with_previous(initial.unionByName(changes.select(*columns)), keys, "t", "wk", "before")
    # A word equal to the one before it, ignoring case and trailing spaces, changes nothing.
    steps = told.where(F.col("t").isNull() | F.col("before").isNull() | (F.col("wk") != F.col("before"))).drop("before")
    steps = freeze(with_previous(steps, keys, "t", "word", "old_word"))
    region = steps.groupBy(*keys).agg(F.min(F.struct("t", "region")).alias("first"), F.max(F.struct("t", "word")).alias("last"))
    table = region.select(F.col("first.region").alias("region"), "number", F.col("last.word").alias("word"))
    log = steps.where(F.col("t").isNotNull()).drop("region").join(region.select(*keys, F.col("first.region").alias("region")), keys)
    return table, log.select("t.payload_id", "t.sent_at", "region", "number", "old_word", F.col("word").alias("new_word")), rejected
