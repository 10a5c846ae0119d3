"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves, in one tree per group (say, per source); the groups' subroots are the leaves of
a last tree, whose top is the root.  Sixteen consecutive nodes make a parent: the SHA-256 of
their digests, written as hexadecimal text and concatenated.

A parent keeps a copy of its hash state from before each child.  To fold a changed row up to the
root, the state before its slot is resumed with the new digest and the siblings to the right;
those to the left are never hashed again.

A tree is cut into blocks of 4,096 nodes, which is what one task holds, so a group with a third
of all rows is spread like any other.  Each round raises all blocks by three levels; the number
of rounds grows with the logarithm of the largest group.  Only digests are shuffled, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredlake.operators.keys import assign_ids
from shredlake.workspace import freeze

FAN_OUT = 16
_DEPTH = 3
_BLOCK = FAN_OUT**_DEPTH

_NODE = "tree long, at long, size long, digest string"
#: Where a node hangs: its slot and its parent's children on each level up to the root.
_PATH = "slots array<int>, runs array<string>, subroot string, root string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values in order, as hexadecimal text.

    A value is written as its length in UTF-8 bytes, a colon and its text; a null as ``-``.  So
    values can't run into each other.
    """
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (tree, block) of sorted rows."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch["tree"].to_numpy(), batch["block"].to_numpy()])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(keys[:, start].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


class _Parent:
    """A parent with the hash state from before each of its children."""

    __slots__ = ("children", "before", "digest")

    def __init__(self, children: list[bytes]):
        self.children = children
        self.before = []
        state = sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, child: bytes) -> bytes:
        """The digest with ``child`` in a slot."""
        state = self.before[slot].copy()
        state.update(child + b"".join(self.children[slot + 1 :]))
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot] + self.children[slot + 1 :])


def _raise_block(nodes: list[bytes], size: int) -> tuple[list[list[_Parent]], bytes]:
    """The levels of parents over a block of a tree with ``size`` nodes, and the block's top."""
    levels = []
    while len(nodes) > 1 or (size > _BLOCK and len(levels) < _DEPTH):
        level = [_Parent(nodes[k : k + FAN_OUT]) for k in range(0, len(nodes), FAN_OUT)]
        levels.append(level)
        nodes = [parent.digest for parent in level]
    return levels, nodes[0]


def _digests(table: pa.Table, column: str) -> list[bytes]:
    return table[column].cast(pa.binary()).to_pylist()


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top of each block, as a node of the next round."""
    rows: list[tuple] = []

    def out() -> pa.RecordBatch:
        tree, at, size, digest = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(tree), pa.array(at), pa.array(size), pa.array(digest)], ["tree", "at", "size", "digest"])

    for table in _blocks(batches):
        size = table["size"][0].as_py()
        top = _raise_block(_digests(table, "digest"), size)[1]
        rows.append((table["tree"][0].as_py(), table["block"][0].as_py(), -(-size // _BLOCK), top.decode()))
        if len(rows) == 10_000:
            yield out()
            rows = []
    if rows:
        yield out()


def _by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "at")


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Rounds of nodes (tree, at, size, digest), until each tree has one."""
    rounds = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        blocks = _by_block(rounds[-1].select("tree", "at", "size", "digest", F.expr(f"at div {_BLOCK}").alias("block")))
        rounds.append(freeze(blocks.mapInArrow(_tops, _NODE)))
        largest = -(-largest // _BLOCK)
    return rounds


def _hung(table: pa.Table) -> tuple[pa.Table, dict]:
    """A block's nodes, and the path of its top, which comes with the first row."""
    first = table.slice(0, 1).select(["slots", "runs", "subroot", "root"]).to_pylist()[0]
    return table.slice(1), first


def _node_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of every node of each block."""
    for table in _blocks(batches):
        nodes, top = _hung(table)
        levels, _ = _raise_block(_digests(nodes, "digest"), nodes["size"][0].as_py())
        slots, runs = [], []
        for k in range(len(nodes)):
            own_slots, own_runs = [], []
            for level in levels:
                k, slot = divmod(k, FAN_OUT)
                own_slots.append(slot)
                own_runs.append(b"".join(level[k].children).decode())
            slots.append(own_slots + top["slots"])
            runs.append(own_runs + top["runs"])
        same = [pa.array([top[name]] * len(nodes), pa.string()) for name in ("subroot", "root")]
        columns = [nodes["tree"].combine_chunks(), nodes["at"].combine_chunks(), pa.array(slots, pa.list_(pa.int32())), pa.array(runs, pa.list_(pa.string())), *same]
        yield pa.RecordBatch.from_arrays(columns, ["tree", "at", "slots", "runs", "subroot", "root"])


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every leaf's proof, and the root that its presented digest folds to."""
    for table in _blocks(batches):
        nodes, top = _hung(table)
        levels, _ = _raise_block(_digests(nodes, "digest"), nodes["size"][0].as_py())
        above = []
        for slot, run in zip(top["slots"], top["runs"]):
            run = run.encode()
            above.append((_Parent([run[k : k + 64] for k in range(0, len(run), 64)]), slot))
        shared = b"".join(parent.siblings(slot) for parent, slot in above)
        proofs, folded = [], []
        for k, node in enumerate(_digests(nodes, "presented")):
            proof = sha256()
            for level in levels:
                k, slot = divmod(k, FAN_OUT)
                proof.update(level[k].siblings(slot))
                node = level[k].fold(slot, node)
            proof.update(shared)
            for parent, slot in above:
                node = parent.fold(slot, node)
            proofs.append(proof.hexdigest())
            folded.append(node.decode())
        same = [pa.array([top[name]] * len(nodes), pa.string()) for name in ("subroot", "root")]
        columns = [nodes["id"].combine_chunks(), nodes["digest"].combine_chunks(), *same, pa.array(proofs, pa.string()), pa.array(folded, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def _walk_down(nodes: DataFrame, tops: DataFrame, step: Callable, schema: str) -> DataFrame:
    """Apply ``step`` to each block of ``nodes`` with the path of its top, which sorts first."""
    below = nodes.withColumn("block", F.expr(f"at div {_BLOCK}"))
    above = tops.select("tree", F.col("at").alias("block"), F.lit(-1).cast("long").alias("at"), "slots", "runs", "subroot", "root")
    return _by_block(below.unionByName(above, allowMissingColumns=True)).mapInArrow(step, schema)


def _paths(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The paths of the first round's nodes, from those of the last round's."""
    for nodes in reversed(rounds[:-1]):
        tops = freeze(_walk_down(nodes, tops, _node_paths, f"tree long, at long, {_PATH}"))
    return tops


@dataclass(frozen=True)
class Manifest:
    """A dataset's tree: rounds of nodes of every group's tree, and of the tree over the groups.

    ``groups`` has one row per group: its value ``group``, the number ``tree`` of its tree and its
    number of rows ``size``.
    """

    groups: DataFrame
    rounds: list[DataFrame]
    top_rounds: list[DataFrame]

    def subroots(self) -> DataFrame:
        """(group, size, digest) of every group."""
        return self.groups.join(self.rounds[-1].select("tree", "digest"), "tree").select("group", "size", "digest")

    def root(self) -> str | None:
        """The digest of the whole dataset; none for an empty one."""
        top = self.top_rounds[-1].first()
        return top["digest"] if top else None


def build_manifest(leaves: DataFrame, group_col: str = "source", id_col: str = "doc_id", leaf_col: str = "leaf", presented_col: str | None = None) -> Manifest:
    """The manifest of rows given by their digests (``row_digest``) in ``leaf_col``.

    Leaves are ordered by id within their group and groups by their text in UTF-8 bytes, nulls
    first in both.  Rows with one id are ordered by digest.  ``presented_col`` holds the digests
    to check with ``fold_rows``, say of rows as received; without it the leaves themselves are.
    Other columns are ignored.  An empty table has no root.
    """
    presented = F.col(presented_col or leaf_col)
    rows = leaves.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), presented.alias("presented"))
    numbered = assign_ids(rows, ["group", "id", "digest"], "place", start_after=-1)
    groups = numbered.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = assign_ids(groups, ["group"], "tree", start_after=-1)
    own = groups.select(F.col("group").alias("of"), "first", "size", "tree")
    nodes = numbered.join(own, F.col("group").eqNullSafe(F.col("of"))).select("tree", (F.col("place") - F.col("first")).alias("at"), "size", "digest", "id", "presented")
    rounds = _grow(freeze(nodes))
    count = groups.count()
    tops = rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(count).cast("long").alias("size"), "digest")
    return Manifest(groups.select("group", "tree", "size"), rounds, _grow(freeze(tops)))


def fold_rows(manifest: Manifest) -> DataFrame:
    """Per row: id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``proof_sha256`` is the digest of the row's siblings on all levels, from its own up and from
    left to right.  ``folded_root`` is the root that follows from the presented digest and those
    siblings; ``verified`` tells whether it is the manifest's.  An empty table gives no rows.
    """
    empty = [F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("runs")]
    root = manifest.top_rounds[-1].select("tree", "at", *empty, F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    groups = _paths(manifest.top_rounds, root).select(F.col("at").alias("tree"), "slots", "runs", "root")
    subroots = manifest.rounds[-1].select("tree", F.col("digest").alias("subroot"))
    tops = groups.join(subroots, "tree").select("tree", F.lit(0).cast("long").alias("at"), "slots", "runs", "subroot", "root")
    leaves = manifest.rounds[0]
    if len(manifest.rounds) > 1:
        tops = _paths(manifest.rounds[1:], tops)
    id_type = leaves.schema["id"].dataType.simpleString()
    rows = _walk_down(leaves, tops, _proofs, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
