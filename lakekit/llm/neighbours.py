"""Approximate nearest neighbours by collision counting on single projections.

Vectors lie in blocks.  A block projects its vectors onto a set of directions and
keeps, for each direction, the projections in sorted order.  A query opens a window
around its own projection in every sorted array and widens all windows in steps.  A
vector found in enough of the windows has collided with the query and is verified: its
inner product is computed on the original components.  Widening stops once the verified
vectors are enough for the size of the block, which sets the recall.

Largest inner products become smallest distances by one more component that gives
every vector of a block the same length.  Blocks hold vectors of similar length, so one
very long vector does not blur the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakekit.session import store

# Vectors in a block, and queries handed to it at once.
BLOCK, QUERIES = 8192, 512
# Projections, and the share of them in which a vector must collide.
PROJECTIONS, COLLISIONS = 64, 0.75
# First half-width of the windows (in units of a vector's length) and its growth.
WIDTH, GROWTH = 1.5, 1.08
# Vectors of a block that are verified at least, in square roots of its size: a small
# block needs a larger share of it for the same recall.
VERIFIED = 9

_PACKED = "ids array<long>, vectors binary, dimensions int"


def _pack(size: int):
    """Gather vectors into rows of up to ``size``, so that a task works on arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []

        def packed() -> pa.RecordBatch:
            width = max(map(len, rows))
            block = np.zeros((len(rows), width))
            for i, row in enumerate(rows):
                block[i, :len(row)] = row
            return pa.record_batch(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([block.tobytes()], pa.binary()), pa.array([width], pa.int32())],
                names=["ids", "vectors", "dimensions"],
            )

        for batch in batches:
            vectors = batch.column("vector")
            flat, ends = vectors.values.to_numpy(), vectors.offsets.to_numpy()
            for i, a, b in zip(batch.column("id").to_pylist(), ends, ends[1:]):
                ids.append(i)
                rows.append(flat[a:b])
                if len(rows) == size:
                    yield packed()
                    ids, rows = [], []
        if rows:
            yield packed()

    return run


class Index:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.scale = np.sqrt(lengths.max())
        lifted = np.column_stack([vectors / self.scale, np.sqrt(np.maximum(0.0, 1 - lengths / self.scale**2))])
        rng, width = np.random.default_rng(8), lifted.shape[1]
        bases = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-PROJECTIONS // width))]
        self.directions = np.column_stack(bases)[:, :PROJECTIONS] * np.sqrt(width)
        projected = np.ascontiguousarray((lifted @ self.directions).T)
        self.order = np.argsort(projected, axis=1).astype(np.uint16)
        # The sorted arrays lie end to end, each lifted above the one before, so that one
        # search places the ends of all windows.
        self.step = 4 * (np.abs(projected).max() + 1)
        self.sorted = (np.sort(projected, axis=1) + self.step * np.arange(len(projected))[:, None]).ravel()

    def candidates(self, query: np.ndarray, at_least: int) -> np.ndarray:
        """Places of the vectors that collide with the query, at least ``at_least`` of them."""
        count = len(self.vectors)
        if count <= at_least:
            return np.arange(count)
        centre = np.append(query / np.linalg.norm(query), 0.0) @ self.directions
        needed, width, first = int(COLLISIONS * len(centre)), WIDTH, count * np.arange(len(centre))
        centre = np.clip(centre, -self.step / 4, self.step / 4) + self.step * np.arange(len(centre))
        while True:
            reach = min(width, self.step / 4)
            low, high = np.searchsorted(self.sorted, [centre - reach, centre + reach]) - first
            if (high - low).sum() * 2 <= self.order.size:
                inside = [row[a:b] for row, a, b in zip(self.order, low, high)]
                collisions = np.bincount(np.concatenate(inside), minlength=count)
            else:  # fewer lie outside the windows
                outside = [row[:a] for row, a in zip(self.order, low)] + [row[b:] for row, b in zip(self.order, high)]
                collisions = len(centre) - np.bincount(np.concatenate(outside), minlength=count)
            found = np.flatnonzero(collisions >= needed)
            if len(found) >= at_least:
                return found
            width *= GROWTH


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = index = None
        for batch in batches:
            for row in range(len(batch)):
                ids, vectors, width, query_ids, queries, query_width = (c[row].as_py() for c in batch.columns)
                common = max(width, query_width)
                if (ids[0], len(ids), width) != last or index.vectors.shape[1] < common:
                    block = np.zeros((len(ids), common))
                    block[:, :width] = np.frombuffer(vectors).reshape(-1, width)
                    index, last = Index(block), (ids[0], len(ids), width)
                names = np.array(ids)
                asked = np.zeros((len(query_ids), index.vectors.shape[1]))
                asked[:, :query_width] = np.frombuffer(queries).reshape(-1, query_width)
                found = []
                for query_id, query in zip(query_ids, asked):
                    near = index.candidates(query, k + 1 + int(VERIFIED * len(ids) ** 0.5))
                    near = near[names[near] != query_id]
                    scores = index.vectors[near] @ query
                    best = np.lexsort((names[near], -scores))[:k]
                    found.append((np.full(len(best), query_id), names[near[best]], scores[best]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "id", "score"])

    return run


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row per id, of vectors that have a direction."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .groupBy("id").agg(F.max("vector").alias("vector"))
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the exact inner
    product in double precision; ties go to the smaller id.  A query does not find its
    own id.  With fewer than ``k`` candidates all are returned.

    Vectors that are NULL, zero or hold NULL or non-finite components take no part,
    nor do NULL ids; of a repeated id the greatest vector counts; a shorter vector
    lacks its last components and counts as zero there.
    """
    usable = store(_usable(vectors, id_col, vector_col).withColumn(
        "length", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    ), "vectors")
    blocks = max(1, -(-usable.count() // BLOCK))
    index = store(
        usable.repartitionByRange(blocks, "length", F.xxhash64("id")).select("id", "vector").mapInArrow(_pack(BLOCK), _PACKED), "vector-blocks"
    )
    asked = store(_usable(queries, id_col, vector_col).mapInArrow(_pack(QUERIES), _PACKED), "vector-queries").toDF(
        "query_ids", "queries", "query_dimensions"
    )
    # Every block of vectors meets every block of queries; the rows are blocks, not vectors.
    best = index.crossJoin(asked).mapInArrow(_search(k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
