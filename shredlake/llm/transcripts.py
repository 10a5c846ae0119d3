"""Speaker turns recovered from plain transcripts and rendered for chat training.

A hidden Markov model reads a conversation line by line.  Its states are the roles, each as the
first or a later line of a turn; it sees the line's speaker marker ("User:", "[bot]", "Q>") and
its kind (question, short, blank, other).  The likeliest path (Viterbi) decides all lines
together, so lines without a marker, or with a wrong one, follow from their neighbours.

Conversations of any length are handled in blocks.  The best way through a block from every
state to every state is a small matrix; chaining a conversation's matrices gives the state in
which each block ends, and then every block is decoded on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shredlake.workspace import freeze

_MARKER = r"^\s*[\[<*#(|]*\s*([A-Za-z]{1,12})\s*[\])|*]*\s*[:>]+\s*"
_MARKED = re.compile(_MARKER)
_KINDS = ["blank", "question", "short", "other"]


def _kind(text: str) -> int:
    """Index of the line's kind."""
    line = text.strip()
    return 0 if not line else 1 if line.endswith("?") else 2 if len(line) < 80 else 3


@dataclass
class RoleModel:
    """Log chances: first state, next state, marker (by name; None for no marker), kind."""

    roles: list[str]
    start: np.ndarray
    step: np.ndarray
    markers: dict[str | None, np.ndarray]
    unknown_marker: np.ndarray
    kinds: np.ndarray

    def sees(self, text: str) -> np.ndarray:
        """Log chance of a line in each state."""
        marked = _MARKED.match(text)
        marker = marked[1].lower() if marked else None
        return self.markers.get(marker, self.unknown_marker) + self.kinds[:, _kind(text)]


def fit_roles(lines: DataFrame, most_markers: int = 1_000) -> RoleModel:
    """Count markers, kinds and successions in labelled ``lines`` (conversation, line, text, role,
    first: whether the line begins a turn).  At most ``most_markers`` markers are kept."""
    marker = F.lower(F.regexp_extract("text", _MARKER, 1))
    line = F.trim("text")
    kind = F.when(line == "", 0).when(line.endswith("?"), 1).when(F.length(line) < 80, 2).otherwise(3)
    order = Window.partitionBy("conversation").orderBy("line")
    rows = lines.where("text is not null and role is not null").select("conversation", "line", "role", F.col("first").cast("int").alias("first"), F.when(marker != "", marker).alias("marker"), kind.alias("kind"))
    rows = freeze(rows.withColumn("before", F.lag(F.struct("role", "first")).over(order)))
    seen = rows.groupBy("role", "first", "marker").count().orderBy(F.desc("count"), "marker").limit(most_markers).collect()
    kinds = rows.groupBy("role", "first", "kind").count().collect()
    steps = rows.groupBy("role", "first", "before").count().collect()
    roles = sorted({r["role"] for r in kinds})
    state = {(role, first): 2 * k + (1 - first) for k, role in enumerate(roles) for first in (0, 1)}
    n = len(state)
    start, step, by_kind = np.full(n, 0.01), np.full((n, n), 0.01), np.full((n, len(_KINDS)), 0.5)
    for r in steps:
        here = state[r["role"], r["first"]]
        if r["before"] is None:
            start[here] += r["count"]
        else:
            step[state[r["before"]["role"], r["before"]["first"]], here] += r["count"]
    for r in kinds:
        by_kind[state[r["role"], r["first"]], r["kind"]] += r["count"]
    names = sorted({r["marker"] for r in seen} | {None}, key=str)
    counts = np.full((n, len(names) + 1), 0.5)  # the last column is for markers never seen
    for r in seen:
        counts[state[r["role"], r["first"]], names.index(r["marker"])] += r["count"]
    share = np.log(counts / counts.sum(axis=1, keepdims=True))
    log = lambda x: np.log(x / x.sum(axis=-1, keepdims=True))
    return RoleModel(roles, log(start), log(step), {m: share[:, k] for k, m in enumerate(names)}, share[:, -1], log(by_kind))


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Consecutive rows of equal conversation and block; rows start with both."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, group in groupby(rows, key=lambda r: (r[0], r[1])):
        yield key, list(group)


def _through(model: RoleModel, texts: list[str]) -> np.ndarray:
    """Best log chance of a block from each state before it (rows) to each state at its end."""
    best = np.where(np.eye(len(model.start), dtype=bool), 0.0, -np.inf)
    for text in texts:
        best = (best[:, :, None] + model.step[None]).max(axis=1) + model.sees(text)
    return best


def _decode(model: RoleModel, texts: list[str], before: int, end: int) -> list[int]:
    """The likeliest states of a block's lines; ``before`` -1 is the conversation's start."""
    best, back = None, []
    for text in texts:
        if best is None:
            ways = (model.start if before < 0 else model.step[before])[None]
        else:
            ways = best[:, None] + model.step
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + model.sees(text)
    path = [end]
    for came in reversed(back[1:]):
        path.append(int(came[path[-1]]))
    return path[::-1]


def recover_turns(lines: DataFrame, model: RoleModel, span: int = 4096) -> DataFrame:
    """(conversation, turn, role, text, rendered) for ``lines`` (conversation long, line long, text).

    ``turn`` is the number of the turn's first line.  ``text`` joins its lines without speaker
    markers; ``rendered`` puts it between role tags.  Line numbers give the order, and those with
    the same quotient by ``span`` form a block.  Lines delivered twice count once; of different
    texts under one number all are kept, in text order.  Null texts are blank lines; rows without
    a conversation or line number are left out.
    """
    shared = lines.sparkSession.sparkContext.broadcast(model)
    rows = lines.where("conversation is not null and line is not null").select("conversation", F.expr(f"line div {span}").alias("block"), "line", F.coalesce("text", F.lit("")).alias("text")).distinct()
    rows = freeze(rows.repartition("conversation", "block").sortWithinPartitions("conversation", "block", "line", "text"))

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conversation, block), group in _by_block(batches):
            best = _through(shared.value, [r[3] for r in group])
            first = model_first(shared.value, group)
            yield pa.RecordBatch.from_pydict({"conversation": [conversation], "block": pa.array([block], pa.int64()), "ways": [best.ravel().tolist()], "first": [first.tolist()]})

    def model_first(model: RoleModel, group: list[tuple]) -> np.ndarray:
        """Best log chance to each end state if the conversation starts here."""
        best = model.start + model.sees(group[0][3])
        for row in group[1:]:
            best = (best[:, None] + model.step).max(axis=0) + model.sees(row[3])
        return best

    def chain(blocks: pd.DataFrame) -> pd.DataFrame:
        """The states before and at the end of each block of one conversation."""
        blocks = blocks.sort_values("block")
        size = len(shared.value.start)
        best, back = np.asarray(blocks["first"].iloc[0]), []
        for ways in blocks["ways"].iloc[1:]:
            step = best[:, None] + np.asarray(ways).reshape(size, size)
            back.append(step.argmax(axis=0))
            best = step.max(axis=0)
        ends = [int(best.argmax())]
        for came in reversed(back):
            ends.append(int(came[ends[-1]]))
        ends = ends[::-1]
        return pd.DataFrame({"conversation": blocks["conversation"], "block": blocks["block"], "before": [-1, *ends[:-1]], "end": ends})

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conversation, block), group in _by_block(batches):
            path = _decode(shared.value, [r[3] for r in group], group[0][4], group[0][5])
            parts: list[list] = []
            for row, state in zip(group, path):
                begins = state % 2 == 0
                if begins or not parts:
                    parts.append([row[2] if begins or group[0][4] < 0 else None, shared.value.roles[state // 2], []])
                parts[-1][2].append(_MARKED.sub("", row[3]) if begins else row[3])
            starts, roles, texts = zip(*parts)
            yield pa.RecordBatch.from_pydict({
                "conversation": pa.array([conversation] * len(parts), pa.int64()), "block": pa.array([block] * len(parts), pa.int64()),
                "turn": pa.array(starts, pa.int64()), "role": pa.array(roles, pa.string()), "text": pa.array(["\n".join(t) for t in texts], pa.string()),
            })

    ways = rows.mapInArrow(matrices, "conversation long, block long, ways array<double>, first array<double>")
    ends = ways.groupBy("conversation").applyInPandas(chain, "conversation long, block long, before int, end int")
    keyed = rows.join(ends, ["conversation", "block"]).select("conversation", "block", "line", "text", "before", "end")
    keyed = keyed.repartition("conversation", "block").sortWithinPartitions("conversation", "block", "line", "text")
    parts = freeze(keyed.mapInArrow(decoded, "conversation long, block long, turn long, role string, text string"))
    # A turn that goes on from an earlier block belongs to the last turn begun before.
    earlier = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = parts.groupBy("conversation", "block").agg(F.max("turn").alias("begun")).select("conversation", "block", F.max("begun").over(earlier).alias("open"))
    whole = parts.join(last, ["conversation", "block"]).withColumn("turn", F.coalesce("turn", "open"))
    turns = whole.groupBy("conversation", "turn").agg(F.min(F.struct("block", "role"))["role"].alias("role"), F.sort_array(F.collect_list(F.struct("block", "text"))).alias("parts"))
    text = F.concat_ws("\n", F.col("parts.text"))
    return turns.select("conversation", "turn", "role", text.alias("text"), F.concat(F.lit("<|"), "role", F.lit("|>\n"), text, F.lit("\n<|end|>")).alias("rendered"))
