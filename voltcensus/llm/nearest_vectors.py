"""Exact top-k search by inner product with pivot tables.

Every vector's distances to many pivots are computed once and stored with it. By
the triangle inequality, the largest difference between the pivot distances of
a query and a candidate is a lower bound of their distance, and with the norms
an upper bound of their inner product. Candidates are evaluated in the order of
that bound until no bound left can reach the k-th best product. How many that
spares depends on the vectors: many if they lie in groups or vary in few
directions, few if they are spread evenly over many.

Queries and candidates meet in blocks of bounded size, each pair of blocks in
one group, and only k rows a query leave a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltcensus.llm.tables import materialized

PIVOTS = 256
QUERY_BLOCK, CANDIDATE_BLOCK = 8192, 8192
STEP = 64
"""Candidates evaluated at a time between two looks at the stopping rule."""


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _scaled(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each row to each pivot, in half the usual precision."""
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0.0)).astype(np.float32)


class Block(NamedTuple):
    """Some vectors of one length, with their ids and distances to the pivots."""

    ids: np.ndarray
    rows: np.ndarray
    apart: np.ndarray


def search_block(queries: Block, candidates: Block, k: int) -> tuple[list[tuple[int, int, float]], int]:
    """(query place, candidate place, product) of each query's k best candidates, and how many products that took.

    A query never meets its own id. Products are compared first and smaller ids
    win ties; all values must be whole numbers.
    """
    ids, rows, table = candidates
    order = np.argsort(ids, kind="stable")
    norms, query_norms = (rows**2).sum(axis=1), (queries.rows**2).sum(axis=1)
    # Stored distances are off by their last digit, which matters where large ones differ little.
    slack = 1e-6 * float(max(table.max(initial=0), queries.apart.max(initial=0))) + 1e-3
    columns = np.ascontiguousarray(table.T)
    found, evaluated = [], 0
    for q, query in enumerate(queries.rows):
        apart = np.zeros(len(rows), dtype=np.float32)
        for column, own in zip(columns, queries.apart[q], strict=True):
            np.maximum(apart, np.abs(column - own), out=apart)
        bound = (norms + query_norms[q] - np.maximum(apart.astype(np.float64) - slack, 0.0) ** 2) / 2
        turn = order[np.argsort(-bound[order], kind="stable")]
        turn = turn[ids[turn] != queries.ids[q]]
        best, products = np.empty(0, dtype=np.int64), np.empty(0)
        for start in range(0, len(turn), STEP):
            if len(best) == k and bound[turn[start]] < products[-1]:
                break
            new = turn[start : start + STEP]
            evaluated += len(new)
            best = np.concatenate([best, new])
            products = np.concatenate([products, rows[new] @ query])
            top = np.lexsort((ids[best], -products))[:k]
            best, products = best[top], products[top]
        found += [(q, b, p) for b, p in zip(best, products, strict=True)]
    return found, evaluated


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """(``query_id``, ``rank`` from 1, ``vec_id``, ``score``): each query's k best of ``vectors`` other than itself.

    Both tables have ``vec_id`` and ``embedding``. Components x count as
    floor(``scale`` * x), and scores are their exact inner products as long as
    those stay below 2**53. Equal scores go to the smaller vec_id. A null
    vec_id, and a vector that is null, empty, or has a null or non-finite
    component, takes no part, and vectors of different length never meet. Rows
    that repeat a vec_id are candidates each; a repeated query is answered once.
    """
    table = lambda df: df.filter(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", _scaled(F.col("embedding"), scale).alias("vector"), F.size("embedding").alias("length")
    )
    sizes = {r.length: r.n for r in table(vectors).groupBy("length").agg(F.count("*").alias("n")).collect()}
    blocks = max(1, math.ceil(max(sizes.values(), default=0) / CANDIDATE_BLOCK))
    drawn = table(vectors).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS * max(1, len(sizes))).collect()
    pivots = {n: np.array([r.vector for r in drawn if r.length == n][:PIVOTS]).reshape(-1, n) for n in sizes}

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for n in np.unique(lengths):
                some = batch.filter(pa.array(lengths == n))
                rows = some.column("vector").flatten().to_numpy().reshape(-1, n)
                apart = pivot_distances(rows, pivots.get(n, np.zeros((0, n))))
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * apart.shape[1])
                lists = pa.ListArray.from_arrays(offsets, pa.array(apart.ravel()))
                yield pa.RecordBatch.from_arrays([*some.columns, lists], names=["vec_id", "vector", "length", "apart"])

    def measured(rows: DataFrame) -> DataFrame:
        return materialized(rows.mapInArrow(measure, StructType([*rows.schema, *StructType.fromDDL("apart array<float>")])))

    candidates, asked = measured(table(vectors)), measured(table(queries).dropDuplicates(["vec_id"]))
    query_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Every row in a random one of its side's blocks, once for each block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            matrix = lambda t, name: t.column(name).combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            asking, others = (Block(t.column("vec_id").to_numpy(), matrix(t, "vector"), matrix(t, "apart")) for t in (left, right))
            found = [(asking.ids[q], others.ids[c], int(p)) for q, c, p in search_block(asking, others, k)[0]]
        columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
        return pa.table({name: column for name, column in zip(["query_id", "vec_id", "score"], columns, strict=True)})

    keys = ["length", "query_block", "block"]
    best = (
        dealt(asked, "query_block", query_blocks, "block", blocks)
        .groupBy(*keys)
        .cogroup(dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
