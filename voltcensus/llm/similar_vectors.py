"""Groups of near-duplicate vectors by product quantisation, confirmed by exact cosines.

1. Equal vectors continue as one with a count, scaled to length 1. A bounded
   sample gives coarse centres, and codebooks for what is left of a vector once
   its centre is taken away.
2. Every vector is listed at its nearest centre, with one code byte for each
   part of that rest and how far the code is off. It also visits the lists
   across those borders that a link could reach from it.
3. A visitor's distances to all codes of a list are sums of table entries. What
   these leave within reach, allowing for how far each code is off, is compared
   exactly. Each vector passes on its number of links and one neighbour to
   stand for its group there, so no list of pairs is built.

A list too large for one task is dealt out in pairs of blocks, which together
still compare everything with everything.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcensus.llm.components import connected_components
from voltcensus.llm.row_groups import whole_groups
from voltcensus.llm.tables import materialized, with_summary
from voltcensus.llm.vector_codes import usable

SAMPLE_VALUES = 2_000_000
"""Centres and codebooks are learned from vectors with about this many numbers, whatever the size of the table."""
SAMPLES_PER_CENTRE = 8
PARTS, ENTRIES = 8, 256
ROUNDS = 8
BLOCK_ROWS = 4096
"""About how many rows of a list meet as many others in one task."""
DISTANCES = 1 << 20
"""Distances held at a time in a task."""


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """From each point (row) to each centre (column)."""
    squares = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.maximum(squares, 0.0)


def cluster(points: np.ndarray, k: int) -> np.ndarray:
    """At most ``k`` centres of ``points`` by Lloyd's rounds, beginning with the first points."""
    centres = points[:k].copy()
    for _ in range(ROUNDS):
        own = squared_distances(points, centres).argmin(axis=1)
        sums, count = np.zeros_like(centres), np.bincount(own, minlength=len(centres))[:, None]
        np.add.at(sums, own, points)
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


class Quantiser:
    """Coarse centres, and a codebook for each part of what they leave of a vector of length 1."""

    def __init__(self, sample: np.ndarray, total: int, reach: float) -> None:
        lists = max(1, min(round(math.sqrt(total)), len(sample) // SAMPLES_PER_CENTRE))
        self.reach = reach
        self.centres = cluster(sample, lists)
        self.apart = np.sqrt(squared_distances(self.centres, self.centres))
        own = squared_distances(sample, self.centres).argmin(axis=1)
        self.books = [cluster(part, ENTRIES) for part in self.parts(sample - self.centres[own])]
        rows = np.bincount(self.lists(sample)[1], minlength=lists) * (total / len(sample))
        self.blocks = np.maximum(1, np.ceil(rows / BLOCK_ROWS)).astype(np.int64)

    @staticmethod
    def parts(x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, min(PARTS, x.shape[1]), axis=1)

    def lists(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(vector, list, listed): each vector's own list, and the later ones that it visits."""
        squares = squared_distances(units, self.centres)
        own = squares.argmin(axis=1)
        beyond = squares - squares[np.arange(len(own)), own][:, None]
        near = (beyond <= 2 * self.reach * self.apart[own]) & (np.arange(len(self.centres)) >= own[:, None])
        near[np.arange(len(own)), own] = True
        row, at = np.nonzero(near)
        return row, at, at == own[row]

    def encode(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what centres leave of vectors, and how far they are off."""
        codes, off = [], np.zeros(len(left))
        for part, book in zip(self.parts(left), self.books, strict=True):
            codes.append(squared_distances(part, book).argmin(axis=1))
            off += ((part - book[codes[-1]]) ** 2).sum(axis=1)
        return np.stack(codes, axis=1), np.sqrt(off)

    def distances(self, units: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """From each vector to what each code of list ``at`` stands for, added up from a table for each part."""
        total = np.zeros((len(units), len(codes)))
        for part, book, code in zip(self.parts(units - self.centres[at]), self.books, codes.T, strict=True):
            total += squared_distances(part, book)[:, code]
        return np.sqrt(total)


def _units(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small numbers would not fit
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


_LISTED = "list long, cell long, block long, listed boolean, a long, b long, rep long, copies long, code binary, off double"
_FOUND = "a long, b long, rep long, links long, root long"


def _list_rows(q: Quantiser):
    """Every class in the cells of its own list and of those it visits."""
    names = [field.split()[0] for field in _LISTED.split(", ")]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, DISTANCES // max(len(q.centres), ENTRIES))
        for batch in batches:
            for first in range(0, len(batch), step):
                some = batch.slice(first, step)
                units = _units(some.column("vector"))
                row, at, listed = q.lists(units)
                own = np.flatnonzero(listed)
                codes, off = np.zeros((len(row), len(q.books)), dtype=np.uint8), np.zeros(len(row))
                codes[own], off[own] = q.encode(units[row[own]] - q.centres[at[own]])
                # A row meets every block of the list, its own included.
                blocks = q.blocks[at]
                block = some.column("a").to_numpy()[row] % blocks
                again = np.repeat(np.arange(len(row)), blocks)
                other = np.arange(len(again)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                cell = np.minimum(block[again], other) * blocks[again] + np.maximum(block[again], other)
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(codes.shape[1]), len(again), [None, pa.py_buffer(codes[again])])
                taken = some.take(pa.array(row[again]))
                columns = [pa.array(x) for x in (at[again], cell, block[again], listed[again])]
                columns += [taken.column(name) for name in ("a", "b", "rep", "copies")]
                columns += [packed.cast(pa.binary()), pa.array(off[again]), taken.column("vector")]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "vector"])

    return work


class Cell:
    """The rows of one list that meet in one task."""

    def __init__(self, q: Quantiser, rows: pa.Table, least: float) -> None:
        get = lambda name: rows.column(name).to_numpy()
        self.q, self.least, self.at = q, least, int(get("list")[0])
        self.units = _units(rows.column("vector").combine_chunks())
        self.codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), dtype=np.uint8).reshape(len(rows), -1)
        self.off, self.copies = get("off"), get("copies")
        self.links, self.root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        listed, block = get("listed"), get("block")
        low, high = divmod(int(get("cell")[0]), int(q.blocks[self.at]))
        if low == high:
            members = np.flatnonzero(listed)
            self.compare(members, members)
            self.compare(np.flatnonzero(~listed), members)
        else:
            self.compare(np.flatnonzero(block == low), np.flatnonzero((block == high) & listed))
            self.compare(np.flatnonzero((block == high) & ~listed), np.flatnonzero((block == low) & listed))

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link rows ``a`` with listed rows ``b``, each pair once if they are the same."""
        if not len(a) or not len(b):
            return
        radius = math.sqrt(max(0.0, 2 - 2 * self.least)) + 1e-6
        rows, pairs = max(1, DISTANCES // len(b)), max(1, DISTANCES // self.units.shape[1])
        for first in range(0, len(a), rows):
            some = a[first : first + rows]
            near = self.q.distances(self.units[some], self.at, self.codes[b]) <= radius + self.off[b]
            if a is b:
                near &= np.arange(len(b)) > np.arange(first, first + len(some))[:, None]
            i, j = np.nonzero(near)
            for k in range(0, len(i), pairs):
                self.link(some[i[k : k + pairs]], b[j[k : k + pairs]])

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        """Count the pairs whose cosine is large enough, and join their groups."""
        linked = np.einsum("ij,ij->i", self.units[i], self.units[j]) >= self.least
        i, j = i[linked], j[linked]
        np.add.at(self.links, i, self.copies[j])
        np.add.at(self.links, j, self.copies[i])
        root = self.root
        while len(i):
            np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
            while (root != root[root]).any():
                root[:] = root[root]
            apart = root[i] != root[j]
            i, j = i[apart], j[apart]


def _search(q: Quantiser, least: float):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, 2):
            for first, last in zip(bounds[:-1], bounds[1:], strict=True):
                group = rows.slice(first, last - first)
                cell = Cell(q, group, least)
                found = np.flatnonzero(cell.links)
                own = group.select(["a", "b", "rep"]).take(pa.array(found)).combine_chunks()
                root = group.column("rep").to_numpy()[cell.root[found]]
                columns = [*(own.column(name).combine_chunks() for name in own.column_names), pa.array(cell.links[found]), pa.array(root)]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "rep", "links", "root"])

    return work


def _links(classes: DataFrame, least: float, certainty: float) -> DataFrame:
    """For each class and cell where it is linked: how often, and a class of its group there."""
    total, length = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return classes.sparkSession.createDataFrame([], _FOUND)
    kind = classes.schema["vector"].dataType.elementType
    fill = F.array_repeat(F.lit(0).cast(kind), F.lit(length) - F.size("vector"))
    classes = classes.withColumn("vector", F.concat("vector", fill))
    wanted, places = max(ENTRIES, SAMPLE_VALUES // length), 1 << 30
    drawn = F.pmod(F.xxhash64("a", "b"), F.lit(places)) < F.lit(min(places, math.ceil(places * wanted / total)))
    sample = classes.filter(drawn).select("a", "vector").toArrow().sort_by("a")
    if not len(sample):  # a few rows may all miss a small share
        return _links(classes, least, math.inf)
    reach = min(math.sqrt(max(0.0, 2 - 2 * least)), certainty * math.sqrt(max(0.0, 2 - 2 * least) / length))
    q = Quantiser(_units(sample.column("vector").combine_chunks()), total, reach)
    schema = f"{_LISTED}, vector {classes.schema['vector'].dataType.simpleString()}"
    rows = classes.select("a", "b", "rep", "copies", "vector").mapInArrow(_list_rows(q), schema)
    rows = rows.repartition("list", "cell").sortWithinPartitions("list", "cell")
    return rows.mapInArrow(_search(q, least), _FOUND)


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, certainty: float = 3.0) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``, ``kept``) for every row of ``vectors``.

    Two vectors are linked if their cosine is at least ``cosine``, in double
    precision. ``n_links`` counts the other rows linked directly; a component is
    named by the smallest vec_id that links lead to, and the row that has it is
    ``kept``. Needs ``vec_id`` and ``embedding``.

    No pair is linked without its exact cosine. A link goes unseen only where it
    leads across a border between lists that is further off than ``certainty``
    standard deviations of what links in random directions reach: at 3, about
    one in a thousand of the links that long. ``math.inf`` finds every link, and
    compares a vector with many more lists.

    A vector that is null, empty, zero or has a null or non-finite component is
    linked with nothing; shorter vectors count as filled up with zeros. Rows
    that repeat a vec_id are compared each, but are in one component. A row
    without vec_id takes no part: it is kept, in no component.
    """
    if not 0 < cosine <= 1:
        raise ValueError(f"cosine must be above 0 and at most 1: {cosine}")
    able = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(able, F.col("embedding")).alias("vector"))
    keys = {"a": F.xxhash64("vector"), "b": F.xxhash64(F.lit(1), F.reverse("vector"))}
    rows = rows.withColumns({name: F.when(F.col("vector").isNotNull(), key) for name, key in keys.items()})
    classes = materialized(
        rows.filter("vector is not null").groupBy("a", "b")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    found = materialized(_links(classes, cosine, certainty))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("a", "b").agg(F.sum("links").alias("links"))
    named = classes.select("a", "b", "rep", "copies").join(links, ["a", "b"], "left").join(groups, F.col("rep") == F.col("node"), "left")
    named = materialized(
        named.select(
            F.col("a").alias("_a"), F.col("b").alias("_b"), F.coalesce("component", "rep").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    joined = with_summary(rows.drop("vector"), named, (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")))
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
