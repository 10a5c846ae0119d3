"""Nearest vectors by inner product, through balanced lists around centroids.

Equal vectors are searched once and share their result.  Every vector is listed under its
nearest centroid, and near a boundary under a few more.  The centroids are found by walking a
graph that links each to its neighbours.  A query visits the nearest lists that hold enough
vectors and those whose centroid isn't much farther away; how much is fitted on a sample so that
the wanted share of true neighbours is found.

Short lists that lie side by side share a task, long ones are split over several, so tasks are of
one size and a query is sent once to each that holds one of its lists.  The sampled vectors in
those lists tell how near a result must be at least, so a task returns little that another one
surpasses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shredlake.workspace import freeze

_COPIES = 4  # lists that a vector is in at most
_NEAR = 1.15  # how much farther than the nearest centroid a further list's may be
_LINKS = 16
_PART_VALUES = 1 << 20  # numbers in the vectors that a task compares at once
_PART_QUERIES = 50_000


@dataclass
class CentroidGraph:
    """Centroids with links to their neighbours, the largest norm, and the fitted ratio."""

    centroids: np.ndarray
    links: np.ndarray
    norm: float
    ratio: float = 1.0
    width: int = 32

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each point and their distances, nearest first.

        All points walk at once: each opens its nearest centroid not opened yet and looks at that
        one's links, until the best ``width`` are all open.
        """
        n, total = len(points), len(self.centroids)
        width = min(width, total)
        rows = np.arange(n)
        seen = np.zeros((n, total), dtype=bool)
        entry = np.unique(np.linspace(0, total - 1, min(total, width), dtype=int))
        ids = np.tile(entry, (n, 1))
        seen[:, entry] = True
        squares = (self.centroids**2).sum(axis=1)
        far = squares[ids] - 2 * points @ self.centroids[entry].T
        opened = np.zeros(ids.shape, dtype=bool)
        while True:
            waiting = np.where(opened, np.inf, far)
            pick = waiting.argmin(axis=1)
            if not np.isfinite(waiting[rows, pick]).any():
                break
            opened[rows, pick] = True
            near = self.links[ids[rows, pick]]
            cost = squares[near] - 2 * np.einsum("nd,nkd->nk", points, self.centroids[near])
            cost[seen[rows[:, None], near]] = np.inf
            seen[rows[:, None], near] = True
            ids, far, opened = np.hstack((ids, near)), np.hstack((far, cost)), np.hstack((opened, np.zeros(near.shape, dtype=bool) | ~np.isfinite(cost)))
            best = np.argsort(far, axis=1, kind="stable")[:, :width]
            ids, far, opened = (np.take_along_axis(a, best, axis=1) for a in (ids, far, opened))
        return ids, np.sqrt(np.maximum(far + (points**2).sum(axis=1)[:, None], 0))

    def lists(self, points: np.ndarray) -> list[np.ndarray]:
        """Lists of each vector: the nearest, and others nearly as near that lie in new directions."""
        ids, far = self.search(points, 2 * _COPIES)
        out = []
        for near, distance in zip(ids, far):
            kept = [near[0]]
            for c, d in zip(near[1:], distance[1:]):
                if d > _NEAR * distance[0] or len(kept) == _COPIES:
                    break
                if (((self.centroids[kept] - self.centroids[c]) ** 2).sum(axis=1) > d * d).all():
                    kept.append(c)
            out.append(np.array(kept))
        return out

    def visited(self, queries: np.ndarray, held: np.ndarray, top: int) -> list[np.ndarray]:
        """Lists that each query visits: together they hold more than ``top`` vectors, or are all.

        Those are the nearest lists that hold so many, and all whose centroid is at most ``ratio``
        times as far as the last of them.  A small isolated group thus counts for no more than
        it holds.  ``held`` counts each vector in its nearest list only, so sums count none twice.
        """
        ids, far = self.search(queries, self.width)
        sums = held[ids].cumsum(axis=1)
        last = (sums <= top).sum(axis=1)
        within = np.minimum(last, ids.shape[1] - 1)
        out = [near[d <= self.ratio * d[k]] for near, d, k in zip(ids, far, within)]
        short = np.flatnonzero(last == ids.shape[1])
        if len(short):
            far = (self.centroids**2).sum(axis=1) - 2 * queries[short] @ self.centroids.T
            for k, near in zip(short, np.argsort(far, axis=1, kind="stable")):
                enough = np.searchsorted(held[near].cumsum(), top, side="right") + 1
                out[k] = np.union1d(out[k], near[:enough])
        return out

    def parts(self, sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """For each list, the first of the parts that it is spread over and their number.

        Lists that are neighbours along the centroids' main direction share a part of about
        ``most`` vectors; a longer list has several parts.
        """
        middle = self.centroids - self.centroids.mean(axis=0)
        order = np.argsort(middle @ np.linalg.eigh(middle.T @ middle)[1][:, -1], kind="stable")
        first, parts = np.zeros(len(sizes), dtype=np.int64), np.ones(len(sizes), dtype=np.int64)
        number, group, held = 0, [], 0
        for at, k in enumerate(order):
            group.append(k)
            held += sizes[k]
            if at + 1 == len(order) or held + sizes[order[at + 1]] > most:
                first[group], parts[group] = number, max(1, -(-held // most))
                number, group, held = number + parts[k], [], 0
        return first, parts

    def raised(self, vectors: np.ndarray) -> np.ndarray:
        """One more coordinate gives all vectors one length; then nearest means largest product."""
        rest = np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0))
        return np.hstack((vectors, rest[:, None]))

    def scaled(self, queries: np.ndarray) -> np.ndarray:
        length = np.linalg.norm(queries, axis=1, keepdims=True)
        return np.hstack((queries * (self.norm / length), np.zeros((len(queries), 1))))


def build_graph(sample: np.ndarray, norm: float, centroids: int, top: int, recall: float, seed: int = 5) -> CentroidGraph:
    """Centroids of a sample by k-means, their links, and the ratio that finds ``recall`` of the
    ``top`` nearest of sampled queries among the sample."""
    rng = np.random.default_rng(seed)
    graph = CentroidGraph(np.empty(0), np.empty(0), norm)
    points = graph.raised(sample)
    k = max(1, min(centroids, len(points)))
    means = points[rng.choice(len(points), k, replace=False)]
    for _ in range(8):
        own = np.concatenate([((means**2).sum(axis=1) - 2 * part @ means.T).argmin(axis=1) for part in np.array_split(points, 1 + len(points) // 4096)])
        sums = np.zeros_like(means)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=k)
        means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], means)
    graph.centroids = means
    between = (means**2).sum(axis=1) - 2 * means @ means.T
    graph.links = np.argsort(between, axis=1, kind="stable")[:, : min(_LINKS, k)]
    graph.width = k
    listed = graph.lists(points)
    queries = rng.choice(len(sample), min(300, len(sample)), replace=False)
    held = np.bincount([near[0] for near in listed], minlength=k)
    needed, width = [], []
    for q, at in zip(queries, graph.scaled(sample[queries])):
        score = sample @ sample[q]
        score[q] = -np.inf
        far = np.sqrt(((means - at) ** 2).sum(axis=1))
        near = np.argsort(far, kind="stable")
        base = max(far[near[min(np.searchsorted(held[near].cumsum(), top, side="right"), k - 1)]], 1e-12)
        width.append(far / base)
        needed += [far[listed[v]].min() / base for v in np.argsort(-score)[:top] if v != q]
    if needed:
        graph.ratio = max(1.0, float(np.quantile(needed, recall))) + 1e-9
        graph.width = min(k, int((np.array(width) <= graph.ratio).sum(axis=1).max() * 1.25) + 8)
    return graph


def _slack(score: np.ndarray, norm: float) -> np.ndarray:
    """A little less than ``score``, by more than two ways to sum a product can differ."""
    return score - 1e-9 * norm * norm


def _best(q: np.ndarray, x: np.ndarray, ids: np.ndarray, visited: np.ndarray, least: np.ndarray, norm: float, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``q``, row of ``x`` and product of each query's ``top`` + 1 best visited vectors of
    at least about ``least``; ties go to the smaller of ``ids``, and an id counts once."""
    rough = np.where(visited, q @ x.T, -np.inf)
    k = min(len(x), (top + 1) * _COPIES)
    least = np.maximum(_slack(np.partition(rough, -k, axis=1)[:, -k], norm), least)
    row, col = np.nonzero((rough >= least[:, None]) & visited)
    cuts = range(0, len(row), 50_000)
    # Summed in one order, so equal products tie.
    score = np.concatenate([np.empty(0), *((x[col[at : at + 50_000]] * q[row[at : at + 50_000]]).sum(axis=1) for at in cuts)])
    order = np.lexsort((ids[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (ids[col[1:]] != ids[col[:-1]])
    row, col, score = row[new], col[new], score[new]
    kept = np.arange(len(row)) - np.searchsorted(row, row) <= top
    return row[kept], col[kept], score[kept]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", sample: int = 20_000, list_size: int = 250, most_centroids: int = 16_384, recall: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` nearest of ``vectors`` for each of ``queries``.

    Both have ``id_col`` (unique) and ``vector_col``.  ``score`` is the inner product in double
    precision; ties go to the smaller id; a query's own id is no result.  Vectors that are null,
    zero, of another length than most, or hold null or non-finite components take no part.  The
    index is fitted on at most ``sample`` vectors and then lists all of them.  With fewer
    candidates than ``top``, all that are found are returned.
    """
    spark = vectors.sparkSession
    v = F.col("v")
    sound = (F.size(v) > 0) & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(v, lambda x: x != 0)
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null").where(F.coalesce(sound, F.lit(False)))
    all_rows, asked = clean(vectors), clean(queries)
    size = all_rows.agg(F.mode(F.size(v), True)).first()[0] or 0
    all_rows, asked = all_rows.where(F.size(v) == size), asked.where(F.size(v) == size)

    schema = "query_id long, rank int, vec_id long, score double"
    # Without queries there is nothing to find.
    blocks = -(-asked.count() // _PART_QUERIES)
    if not blocks:
        return spark.createDataFrame([], schema)

    # Of equal vectors only the smallest ids can be among the nearest.
    key = [F.xxhash64("v").alias("k1"), F.hash("v").alias("k2")]
    first = F.row_number().over(Window.partitionBy("k1", "k2").orderBy("id"))
    few = all_rows.select("id", "v", *key).withColumn("nth", first).where(F.col("nth") <= top + 1)
    distinct = freeze(few.groupBy("k1", "k2").agg(F.min_by("v", "id").alias("v"), F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("ids")))

    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    total, norm = distinct.agg(F.count(F.lit(1)), F.max(length)).first()
    if not total:
        return spark.createDataFrame([], schema)
    drawn = distinct.select("id", "v").orderBy(F.xxhash64("id")).limit(sample).toPandas()
    centroids = min(most_centroids, max(1, total // list_size), max(1, len(drawn) // 8))
    graph = build_graph(np.array(drawn["v"].tolist()), norm, centroids, top, recall)
    shared = spark.sparkContext.broadcast(graph)
    found_schema = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "ids": pa.list_(pa.int64()), "score": pa.float64()})

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                lists = shared.value.lists(shared.value.raised(_matrix(batch.column("v"))))
                row = np.repeat(np.arange(len(batch)), [len(x) for x in lists])
                nearest = np.diff(row, prepend=-1) > 0
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lists).astype(np.int32)), pa.array(nearest), *batch.take(pa.array(row)).columns], ["list", "nearest", "id", "v", "ids"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first, parts, known_list, known = plan.value
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                q = _matrix(batch.column("v"))
                score, least, row, part, lists = q @ known.T, np.full(len(q), -np.inf), [], [], []
                for k, near in enumerate(shared.value.visited(shared.value.scaled(q), held, top)):
                    met = score[k, np.isin(known_list, near)]
                    if len(met) > top:
                        least[k] = _slack(np.partition(met, -top - 1)[-top - 1], norm)
                    for f in np.unique(first[near]):
                        own = near[first[near] == f]
                        for chunk in range(parts[own[0]]):
                            row.append(k)
                            part.append(f + chunk)
                            lists.append(own)
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(lists, pa.list_(pa.int32())), pa.array(least[row]), *batch.take(pa.array(row, pa.int64())).columns], ["part", "lists", "least", "id", "v"])

    def compare(asked: pa.Table, listed: pa.Table) -> pa.Table:
        found = [found_schema.empty_table()]
        x, ids, own = _matrix(listed["v"].combine_chunks()), listed["id"].to_numpy(), listed["list"].to_numpy()
        for at in range(0, len(asked) if len(listed) else 0, 256):
            some = asked.slice(at, 256)
            q, visited = _matrix(some["v"].combine_chunks()), np.zeros((len(some), centroids), dtype=bool)
            for k, lists in enumerate(some["lists"].to_pylist()):
                visited[k, lists] = True
            row, col, score = _best(q, x, ids, visited[:, own], some["least"].to_numpy(), norm, top)
            found.append(pa.Table.from_arrays([some["id"].take(row), listed["id"].take(col), listed["ids"].take(col), pa.array(score)], schema=found_schema))
        return pa.concat_tables(found)

    listed = freeze(distinct.select("id", "v", "ids").mapInArrow(placed, "list int, nearest boolean, id long, v array<double>, ids array<long>"))
    # One row per list, so at most ``most_centroids``.
    sizes = listed.groupBy("list").agg(F.count(F.lit(1)), F.count_if("nearest")).toPandas().to_numpy(dtype=np.int64)
    counts = np.zeros((2, centroids), dtype=np.int64)
    counts[:, sizes[:, 0]] = sizes[:, 1:].T
    first, parts = graph.parts(counts[0], max(1, _PART_VALUES // size))
    drawn = listed.where("nearest").select("list", "v").orderBy(F.xxhash64("id")).limit(sample).toPandas()
    plan = spark.sparkContext.broadcast((counts[1], first, parts, drawn["list"].to_numpy(), np.array(drawn["v"].tolist())))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    asked = asked.select("id", "v").mapInArrow(visits, "part int, lists array<int>, least double, id long, v array<double>").withColumn("block", block)
    places = F.broadcast(spark.createDataFrame([(k, int(f), int(n)) for k, (f, n) in enumerate(zip(first, parts))], "list int, first int, parts int"))
    part = (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int")
    listed = listed.join(places, "list").select("list", "id", "v", "ids", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = asked.groupBy("part", "block").cogroup(listed.groupBy("part", "block")).applyInArrow(compare, "query_id long, id long, ids array<long>, score double")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rows = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id").distinct()
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
