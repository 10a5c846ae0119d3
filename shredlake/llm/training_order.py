"""Token sequences written to disk in their training order.

Each sequence gets a random but repeatable place in the order from a keyed permutation of the
whole numbers below a bound: a Feistel network on the next even number of bits, walked on along
its cycle until the value is below the bound.  Nothing is sorted globally and no count is needed
beforehand.  Each shard takes one range of places and holds its sequences in order, all of one
size in bytes, so a reader finds any of them by arithmetic and resumes where it stopped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredlake.llm.tokens import token_ids, vocabulary
from shredlake.llm.word_hashes import mix

_PER_TASK_BITS = 28  # sequences that one task can number


def permuted(numbers: np.ndarray, bound: int, key: int, rounds: int = 6) -> np.ndarray:
    """Where the keyed permutation of 0 .. bound - 1 puts each number."""
    half = np.uint64(max(1, (max(bound - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + mix(np.array([key], dtype=np.uint64)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= bound]
    return out.astype(np.int64)


def _sequences(path: str, length: int, end_id: int, key: int, tasks: int):
    """Sequences of ``length`` ids cut from the documents of one task, with their place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = vocabulary(path), TaskContext.get().partitionId()
        room, made = length - 1, 0
        end = np.array([end_id], dtype=np.uint32)
        held: list[np.ndarray] = []

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal made
            if ids.max() >> 16:
                raise ValueError("a token id needs more than 16 bits; use a vocabulary of at most 65,536")
            block = ids.reshape(-1, room).astype("<u2")
            numbers = (np.arange(made, made + len(block), dtype=np.int64)) * tasks + task
            made += len(block)
            if made >> _PER_TASK_BITS:
                raise ValueError("one task holds more sequences than can be numbered; read the table in more parts")
            place = permuted(numbers, tasks << _PER_TASK_BITS, key)
            return pa.RecordBatch.from_arrays([pa.array(place), pa.array([r.tobytes() for r in block], pa.binary())], ["place", "ids"])

        for batch in batches:
            for text in batch.column(0):
                held += [token_ids(encoding, text.as_py()), end]
            ids = np.concatenate(held)
            whole = len(ids) // room * room
            if whole:
                yield rows(ids[:whole])
            held = [ids[whole:]]
        if held and len(held[0]):
            yield rows(np.append(held[0], np.full(-len(held[0]) % room, end_id, dtype=np.uint32)))

    return run


def write_training_order(documents: DataFrame, folder: str, vocabulary_path: str, key: int, shards: int, length: int = 2048, text_col: str = "text") -> None:
    """Write every text's ids as sequences in training order to a new ``folder``.

    Documents follow one another, each closed by id 0, and are cut every ``length`` - 1 ids; id
    0 closes each sequence and fills up the last of each task.  Ids are little-endian unsigned
    16-bit integers; a larger id is an error.  A null or empty text is its end id.
    An empty table gives shards without sequences.
    """
    texts = documents.select(F.col(text_col).alias("text"))
    tasks = max(1, texts.rdd.getNumPartitions())
    placed = texts.mapInArrow(_sequences(vocabulary_path, length, 0, key, tasks), "place long, ids binary")
    shard = F.expr(f"cast(place * {shards} div {tasks << _PER_TASK_BITS} as int)")
    ordered = placed.repartitionById(shards, shard).sortWithinPartitions("place")
    # The closing id 0 is what the writer puts behind each row.
    ordered.select(F.col("ids").cast("string").alias("value")).write.option("lineSep", "\0\0").text(folder)


def shard_index(spark: SparkSession, folder: str, length: int = 2048) -> list[tuple[str, int, int]]:
    """(file, first slot, sequences) of each shard in order; one row per file."""
    files = sorted((r["path"], r["length"] // (2 * length)) for r in spark.read.format("binaryFile").load(folder).select("path", "length").collect())
    firsts = accumulate((n for _, n in files), initial=0)
    return [(path, first, n) for (path, n), first in zip(files, firsts)]


def read_training_order(spark: SparkSession, folder: str, first: int = 0, length: int = 2048) -> DataFrame:
    """(slot, shard, position, n_ids, ids_crc32, ids) of the sequences from slot ``first`` on.

    Shards that end before ``first`` aren't opened.  ``n_ids`` leaves out the closing ids.
    """
    index = [s for s in shard_index(spark, folder, length) if s[1] + s[2] > first]
    firsts = {path: (k, at) for k, (path, at, _) in enumerate(index)}
    stride = 2 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, (shard, start) = content.as_buffer(), firsts[path]
                block = np.frombuffer(data, dtype="<u2").reshape(-1, length)
                for low in range(max(0, first - start), len(block), 1000):
                    part = block[low : low + 1000]
                    used = length - np.argmax(part[:, ::-1] != 0, axis=1)
                    yield pa.RecordBatch.from_pydict({
                        "slot": pa.array(np.arange(start + low, start + low + len(part), dtype=np.int64)),
                        "shard": pa.array(np.full(len(part), shard, dtype=np.int32)),
                        "position": pa.array((low + np.arange(len(part), dtype=np.int64)) * stride),
                        "n_ids": pa.array(np.where(part.any(axis=1), used, 0).astype(np.int32)),
                        "ids_crc32": pa.array([zlib.crc32(r) for r in part], pa.int64()),
                        "ids": pa.array([r.tobytes() for r in part], pa.binary()),
                    })

    schema = "slot long, shard int, position long, n_ids int, ids_crc32 long, ids binary"
    if not index:
        return spark.createDataFrame([], schema)
    return spark.read.format("binaryFile").load([path for path, _, _ in index]).select("path", "content").mapInArrow(run, schema)
