"""Nearest vectors by inner product through a forest of random-projection trees.

Every tree halves a sample of the vectors again and again by a plane between two of them. All vectors
are filed in their leaf of each tree. A query walks the whole forest with one priority queue, always
going on where it is farthest on the right side of a plane, until the leaves it has met hold enough
vectors. What those leaves hold is ranked by the exact inner product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.tables import saved

QUERIES_PER_BLOCK = 2000
ROWS_PER_PART = 4000


class Forest:
    """Trees over a sample; node ``i`` has the children ``2 i + 1`` and ``2 i + 2``, and the last level are the leaves.

    An extra coordinate brings all vectors to one length, so that the largest inner product with a query is
    the smallest angle to it.
    """

    def __init__(self, sample: np.ndarray, longest: float, trees: int, depth: int, seed: int = 3):
        self.longest, self.depth = longest, depth
        r = np.random.default_rng(seed)
        sample = self.lengthened(sample)
        self.planes = np.zeros((trees, 2**depth - 1, sample.shape[1]))
        self.offsets = np.zeros((trees, 2**depth - 1))
        for t in range(trees):
            held = {0: np.arange(len(sample))}
            for node in range(2**depth - 1):
                rows = held.pop(node)
                if len(rows) > 1:
                    a, b = sample[r.choice(rows, 2, replace=False)]
                    plane = a - b if (a != b).any() else r.standard_normal(len(a))
                    self.planes[t, node] = plane / np.linalg.norm(plane)
                    sides = sample[rows] @ self.planes[t, node]
                    self.offsets[t, node] = np.median(sides)
                    right = sides > self.offsets[t, node]
                    held[2 * node + 1], held[2 * node + 2] = rows[~right], rows[right]
                else:
                    held[2 * node + 1], held[2 * node + 2] = rows, rows[:0]

    def lengthened(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (x**2).sum(1), 0))
        return np.column_stack([x, rest])

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Each vector's leaf in each tree."""
        x = self.lengthened(x)
        out = np.zeros((len(x), len(self.planes)), np.int64)
        for t, (planes, offsets) in enumerate(zip(self.planes, self.offsets)):
            for _ in range(self.depth):
                node = out[:, t]
                out[:, t] = 2 * node + 1 + ((x * planes[node]).sum(1) > offsets[node])
        return out - (2**self.depth - 1)

    def search(self, query: np.ndarray, sizes: np.ndarray, wanted: float) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs to look at, best first, until they hold ``wanted`` rows, repeats counted."""
        query = np.append(query * (self.longest / np.linalg.norm(query)), 0)
        sides = self.planes @ query - self.offsets
        queue = [(-math.inf, t, 0) for t in range(len(self.planes))]
        found, held = [], 0
        inner = self.planes.shape[1]
        while queue and held < wanted:
            worst, t, node = heapq.heappop(queue)
            if node >= inner:
                found.append((t, node - inner))
                held += sizes[t, node - inner]
                continue
            side = sides[t, node]
            heapq.heappush(queue, (max(worst, side), t, 2 * node + 1))
            heapq.heappush(queue, (max(worst, -side), t, 2 * node + 2))
        return found


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 4, share: float = 1.2, leaf_sample: int = 150, max_sample: int = 20_000
) -> DataFrame:
    """Find each query's ``k`` vectors with the largest inner product.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. Null, empty and zero vectors and those with null
    or non-finite components take no part, nor do vectors of another length than most; a query never finds its own id. Rows equal in id
    and vector count once. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties by the smaller id, and fewer than
    ``k`` rows only where there are fewer vectors.

    Planes are fitted on at most ``max_sample`` vectors, chosen by hash, with ``leaf_sample`` of them to a leaf; all vectors
    are filed. ``share`` says how many rows a query looks at in all trees together, as a part of the table. Vectors
    without any structure are the hardest case; the default is set for a recall above 0.9 even there.
    """
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(f"vec_id is not null and {usable}")
    rows = saved(clean(vectors).distinct())
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    about = rows.agg(F.count("*").alias("rows"), F.max(length).alias("longest"), F.mode(F.size("embedding")).alias("width")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not about.rows:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("embedding") == about.width)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).select("embedding").toArrow().column(0)
    fitted = np.array(sample.to_pylist())
    depth = max(0, round(math.log2(max(1, len(fitted) / leaf_sample))))
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(fitted, about.longest, trees, depth))

    filed = saved(rows.mapInArrow(_filing(forest), "tree int, leaf int, vec_id long, embedding array<double>"))
    sizes = np.zeros((trees, 2**depth), np.int64)
    for tree, leaf, count in filed.groupBy("tree", "leaf").count().collect():
        sizes[tree, leaf] = count
    asked = clean(queries).distinct().filter(F.size("embedding") == about.width)
    visits = saved(asked.mapInArrow(_visiting(forest, sizes, share * about.rows), "tree int, leaf int, query_id long, query array<double>"))

    blocks = max(1, math.ceil(visits.select("query_id").distinct().count() / QUERIES_PER_BLOCK))
    parts = F.element_at(F.lit([max(1, math.ceil(int(s) / ROWS_PER_PART)) for s in sizes.ravel()]), F.col("tree") * 2**depth + F.col("leaf") + 1)
    cell = ["tree", "leaf", "part", "block"]
    held = filed.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asking = visits.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    def rank(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        return _nearest(held, asking, k)

    near = asking.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInPandas(lambda a, h: rank(h, a), "query_id long, vec_id long, score double")
    place = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return near.distinct().withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filing(forest):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            for tree, leaf in enumerate(forest.value.leaves(x).T):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), tree, np.int32)), pa.array(leaf.astype(np.int32)), batch.column(0), batch.column(1)],
                    names=["tree", "leaf", "vec_id", "embedding"],
                )

    return file


def _visiting(forest, sizes: np.ndarray, wanted: float):
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                found = [forest.value.search(np.array(q), sizes, wanted) for q in part.column(1).to_pylist()]
                row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                at = np.array([x for f in found for x in f], np.int32).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at[:, 0]), pa.array(at[:, 1]), part.column(0).take(row), part.column(1).take(row)], names=["tree", "leaf", "query_id", "query"]
                )

    return visit


def _nearest(held: pd.DataFrame, asking: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of some vectors for each of some queries.

    Matrix products round equal vectors differently by their place, so they only preselect.
    """
    out = []
    if len(held) and len(asking):
        ids, x = held.vec_id.to_numpy(), np.stack(held.embedding.to_numpy())
        for start in range(0, len(asking), 256):
            part = asking.iloc[start : start + 256]
            queries = np.stack(part["query"].to_numpy())
            rough = queries @ x.T
            for query_id, query, scores in zip(part.query_id, queries, rough):
                scores[ids == query_id] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                rows = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else scores > -np.inf))
                exact = (x[rows] * query).sum(1)
                best = np.lexsort((ids[rows], -exact))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
