"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds of assigning and averaging. Most parts
keep their entry from one round to the next, and bounds show it without
comparing them again: each part remembers how far its own entry and the next
best one were when it was last compared with all, and in which round that was.
All earlier codebooks are kept, so the entries' true net displacement since that
round is known; it is often far shorter than the sum of their steps (Newling
and Fleuret, 2016).

A round is one pass over the vectors, written to the shared folder. What the
next codebooks need of it are sums, which tasks add up for each batch and put
into a column of their own, so no vector is shuffled or read for them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltcensus.session import new_location
from voltcensus.sources.fs import FileSystem

LARGEST = 2**26
"""Scaled components count as at most this in size, so that sums and squared distances stay exact."""

_STATE = "_vector array<int>, _codes binary, _near binary, _far binary, _since binary, _error long, _sums array<long>"


class Codes(NamedTuple):
    """Coded rows, and the codebooks as whole numbers by part, entry and position."""

    rows: DataFrame
    codebooks: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


class Bounds:
    """How far the entries of one part's codebook have moved since each earlier round."""

    def __init__(self, history: np.ndarray) -> None:
        moved = np.sqrt(((history[-1] - history).astype(np.float64) ** 2).sum(axis=2))
        self.own = moved
        rest = np.repeat(moved[:, None, :], moved.shape[1], axis=1)
        rest[:, np.arange(moved.shape[1]), np.arange(moved.shape[1])] = 0.0
        self.others = rest.max(axis=2)


def assign(x: np.ndarray, history: np.ndarray, state: tuple[np.ndarray, ...] | None) -> tuple[tuple[np.ndarray, ...], int]:
    """The nearest entry of the last codebook in ``history`` for each row of ``x``, and how many rows were compared with all.

    ``state`` holds each row's entry, its distance and the next best one's when
    they were last measured, and the round of that; the new state is returned.
    Of equally near entries the first counts.
    """
    entries, now = history[-1], len(history) - 1
    if state is None:
        code, near, far = np.zeros(len(x), dtype=np.uint8), np.zeros(len(x)), np.zeros(len(x))
        since, open_ = np.zeros(len(x), dtype=np.uint8), np.arange(len(x))
    else:
        code, near, far, since = (part.copy() for part in state)
        bounds = Bounds(history)
        # Distances are rounded, so bounds that all but meet decide nothing.
        least = (far - bounds.others[since, code]) * (1 - 1e-9) - 1e-6
        open_ = np.flatnonzero(near + bounds.own[since, code] >= least)
        measured = np.sqrt(((x[open_] - entries[code[open_]]) ** 2).sum(axis=1))
        open_ = open_[measured >= least[open_]]
    squares = np.stack([((x[open_] - entry) ** 2).sum(axis=1) for entry in entries], axis=1)
    code[open_] = squares.argmin(axis=1)
    ranked = np.sort(squares, axis=1)
    near[open_] = np.sqrt(ranked[:, 0])
    far[open_] = np.sqrt(ranked[:, 1]) if len(entries) > 1 else np.inf
    since[open_] = now
    return (code, near, far, since), len(open_)


def _round(history: np.ndarray, kept: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass: new codes for every row, their errors, and the sums of each entry's parts."""
    _, parts, entries, width = history.shape
    kinds = (np.uint8, np.float64, np.float64, np.uint8)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column("_vector")
            x = vectors.flatten().to_numpy().astype(np.int64).reshape(len(batch), parts, width)
            old = None
            if len(history) > 1:
                columns = (batch.column(name) for name in ("_codes", "_near", "_far", "_since"))
                old = [np.frombuffer(b"".join(c.to_pylist()), kind).reshape(-1, parts) for c, kind in zip(columns, kinds, strict=True)]
            new, error, sums = [], np.zeros(len(batch), dtype=np.int64), []
            for p in range(parts):
                state, _ = assign(x[:, p], history[:, p], old and tuple(column[:, p] for column in old))
                new.append(state)
                error += ((x[:, p] - history[-1, p][state[0]]) ** 2).sum(axis=1)
                total = np.zeros((entries, width + 1), dtype=np.int64)
                np.add.at(total, state[0], np.concatenate([x[:, p], np.ones((len(batch), 1), dtype=np.int64)], axis=1))
                sums.append(total)
            packed = []
            for column, kind in zip(zip(*new, strict=True), kinds, strict=True):
                data = pa.py_buffer(np.ascontiguousarray(np.stack(column, axis=1), dtype=kind))
                fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts * np.dtype(kind).itemsize), len(batch), [None, data])
                packed.append(fixed.cast(pa.binary()))
            added = pa.array([np.concatenate(sums).ravel(), *[None] * (len(batch) - 1)], pa.list_(pa.int64()))
            columns = [*(batch.column(name) for name in kept), vectors, *packed, pa.array(error), added]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *(f.split()[0] for f in _STATE.split(", "))])

    return work


def learn_codes(
    vectors: DataFrame, keep: list[str], *, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> Codes:
    """Rows with the columns ``keep``, ``code`` (one byte a part) and ``error``, and the codebooks they refer to.

    ``vectors`` has ``vec_id`` and ``embedding``. Components x count as
    floor(``scale`` * x), and ``error`` is the squared distance between such a
    vector and what its code stands for. Codebooks start as the parts of the
    smallest vec_ids; every round replaces each entry by the floor of the mean
    of its parts, and one that no part uses stays.

    Rows whose vector is null, empty, or has a null or non-finite component are
    left out. Shorter vectors count as filled up with zeros, to a length that
    ``parts`` divides. A null vec_id comes last, and rows that repeat a vec_id
    are vectors each. With fewer vectors than ``entries`` codebooks are shorter.
    """
    if not 0 < entries <= 256 or rounds > 255:
        raise ValueError(f"codes have one byte for at most 256 entries and rounds: {entries}, {rounds}")
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    whole = F.transform(whole, lambda x: F.least(F.greatest(x, F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    rows = vectors.filter(usable(F.col("embedding"))).select("vec_id", *[F.col(c).alias(f"_keep_{c}") for c in keep], whole.alias("_vector"))
    kept = [f"_keep_{c}" for c in keep]
    longest = rows.agg(F.max(F.size("_vector"))).first()[0]
    fields = StructType([rows.schema[name] for name in kept])
    if longest is None:
        coded = spark.createDataFrame([], fields).select(*[F.col(k).alias(c) for k, c in zip(kept, keep, strict=True)])
        coded = coded.withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")})
        return Codes(coded, np.zeros((parts, 0, 0), dtype=np.int64))
    width = math.ceil(longest / parts)
    fill = F.array_repeat(F.lit(0), F.lit(width * parts) - F.size("_vector"))
    rows = rows.withColumn("_vector", F.concat("_vector", fill))
    first = rows.select("vec_id", "_vector").orderBy(F.col("vec_id").asc_nulls_last(), "_vector").limit(entries).collect()
    start = np.array([r["_vector"] for r in first], dtype=np.int64).reshape(len(first), parts, width)
    history = start.transpose(1, 0, 2)[None]

    schema = StructType([*fields, *StructType.fromDDL(_STATE)])
    folder = new_location(spark, "vector-codes")
    files = FileSystem(spark, folder)
    for number in range(rounds + 1):
        path = f"{folder}/round-{number}"
        rows.mapInArrow(_round(history, kept), schema).write.parquet(path)
        if number:
            files.delete_own(f"{folder}/round-{number - 1}")
        rows = spark.read.schema(schema).parquet(path)
        if number < rounds:
            history = np.concatenate([history, _averaged(rows, history[-1])[None]])
    coded = rows.select(*[F.col(k).alias(c) for k, c in zip(kept, keep, strict=True)], F.col("_codes").alias("code"), F.col("_error").alias("error"))
    return Codes(coded, history[-1])


def _averaged(rows: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The next codebooks from the sums that tasks left beside the rows; only one number a position is collected."""
    sums = rows.filter("_sums is not null").select(F.posexplode("_sums").alias("place", "value"))
    found = np.zeros(entries.size + entries.shape[0] * entries.shape[1], dtype=np.int64)
    for place, value in sums.groupBy("place").agg(F.sum("value")).collect():
        found[place] = value
    found = found.reshape(*entries.shape[:2], -1)
    count = found[:, :, -1:]
    return np.where(count > 0, found[:, :, :-1] // np.maximum(count, 1), entries)
