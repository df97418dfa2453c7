"""Groups of near-duplicate texts by b-bit MinHash, confirmed on the full shingle sets.

1. Every text becomes a set of hashed word shingles. Its MinHash minima give
   band keys, and their low bits are packed into a short signature. Texts with
   equal sets continue as one.
2. Sets that share a band key are candidates. Counting equal positions of two
   packed signatures, corrected for positions that agree by chance, estimates
   their similarity; pairs well below the threshold are left out, and the
   others join their texts into clusters.
3. Inside a cluster the full sets decide: a search from set to set compares
   each one with those not yet reached, so every link that could join two
   groups is checked, and no list of pairs is built.

A bucket or cluster too large for one task is dealt out in pairs of blocks,
which together still compare everything with everything.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcensus.llm.components import connected_components
from voltcensus.llm.row_groups import whole_groups
from voltcensus.llm.tables import materialized, with_summary
from voltcensus.llm.word_arrays import chunks, mix, split_words

HASHES, LOW_BITS = 128, 4
MISSED = 1e-6
"""Chance at most that a pair at the threshold shares no band, and that its estimate leaves it out."""
SLACK = 0.15
"""Candidates estimated less than this below the threshold are compared even where estimates vary little."""
BLOCK_SETS = 8192
BLOCK_SHINGLES = 4_000_000

_draws = np.random.default_rng(7)
FACTORS = _draws.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
TERMS = _draws.integers(0, 2**32, HASHES, dtype=np.uint32)
PLACES = _draws.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def candidate_rule(percent: int) -> tuple[int, int, float]:
    """The number of bands, the hashes in each and the least estimate that find pairs sharing ``percent`` percent."""
    share, chance = percent / 100, 0.5**LOW_BITS
    for rows in range(HASHES, 0, -1):
        alike = min(share**rows, 1 - MISSED)
        bands = math.ceil(math.log(MISSED) / math.log1p(-alike)) if alike > 0 else HASHES + 1
        if bands * rows <= HASHES:
            break
    else:
        raise ValueError(f"{HASHES} hash functions are too few to find texts that share only {percent}%")
    equal = share + (1 - share) * chance
    least, below = 0, (1 - equal) ** HASHES
    while below <= MISSED:
        least += 1
        below += math.comb(HASHES, least) * equal**least * (1 - equal) ** (HASHES - least)
    return bands, rows, min((least / HASHES - chance) / (1 - chance), share - SLACK)


def shingle_sets(data: bytes, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``width``-word shingles of each text, sorted, and where each text's begin.

    A text with fewer words gives its whole sequence as one shingle, one without words none.
    """
    words = split_words(data, offsets, lower=True)
    hashes = np.concatenate([words.hashes(), np.zeros(width, dtype=np.uint64)])
    n = words.counts()
    sums = sum((hashes[k : len(hashes) - width + k] * PLACES[k] for k in range(width)), np.uint64(0))
    short = np.flatnonzero((n > 0) & (n < width))
    for size in np.unique(n[short]):
        at = words.first[:-1][short[n[short] == size]]
        sums[at] = sum((hashes[at + k] * PLACES[k] for k in range(size)), PLACES[width + size])
    made = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    found = mix(sums[np.repeat(words.first[:-1] - bounds[:-1], made) + np.arange(bounds[-1])])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        found[a:b].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    new[bounds[:-1][made > 0]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def minima(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions (rows) over each non-empty set (columns)."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = bounds[:-1]
    out = np.empty((HASHES, len(starts)), dtype=np.uint32)
    first = 0
    while first < len(starts):  # few enough at a time to stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + 65_536, side="right")) - 1)
        part, cuts = short[bounds[first] : bounds[last]], starts[first:last] - starts[first]
        for k in range(HASHES):
            out[k, first:last] = np.minimum.reduceat(part * FACTORS[k] + TERMS[k], cuts)
        first = last
    return out


def pack_signatures(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima: for each set one row, holding a 64-bit word per bit plane and 64 hashes."""
    planes = [np.packbits((least >> np.uint32(p)).astype(np.uint8) & 1, axis=0) for p in range(LOW_BITS)]
    return np.ascontiguousarray(np.concatenate(planes).T).view(np.uint64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sets from their packed signatures, row by row."""
    planes = (a ^ b).reshape(len(a), LOW_BITS, HASHES // 64)
    differ = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1, dtype=np.int64)
    chance = 0.5**LOW_BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


def fingerprints(docs: DataFrame, width: int, n_bands: int, band_rows: int) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``set_a``, ``set_b``, ``bands``, ``bits``) of every text."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in chunks(batch.column(1)):
                shingles, bounds = shingle_sets(data, offsets, width)
                size = np.diff(bounds)
                full = size > 0
                keys = np.zeros((2, len(size)), dtype=np.uint64)
                bands = np.zeros((len(size), n_bands), dtype=np.uint64)
                bits = np.zeros((len(size), HASHES * LOW_BITS // 64), dtype=np.uint64)
                if full.any():
                    edges = np.append(bounds[:-1][full], bounds[-1])
                    for key, salt in zip(keys, PLACES[:2], strict=True):
                        key[full] = np.add.reduceat(mix(shingles ^ salt), edges[:-1])
                    least = minima(shingles, edges)
                    rows = least[: n_bands * band_rows].reshape(n_bands, band_rows, -1).astype(np.uint64)
                    rows = (rows * PLACES[None, :band_rows, None]).sum(axis=1) + PLACES[:n_bands, None]
                    bands[full], bits[full] = mix(rows).T, pack_signatures(least)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, end - start),
                        pa.array(size),
                        *(pa.array(key.view(np.int64)) for key in keys),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, bands.size + 1, n_bands, dtype=np.int32)), pa.array(bands.ravel().view(np.int64))
                        ),
                        pa.FixedSizeBinaryArray.from_buffers(
                            pa.binary(bits.shape[1] * 8), len(bits), [None, pa.py_buffer(bits)]
                        ).cast(pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"],
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _with_blocks(rows: DataFrame, group: str, size: Column, limit: int) -> DataFrame:
    """``rows`` with ``blocks``: how many blocks their group is split into for each to hold about ``limit`` of ``size``.

    Sizes are added up before they are shuffled, and only the few groups above
    the limit are joined back, so no task gets all rows of a large group.
    """
    totals = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(size).alias("_total"))
    large = materialized(totals.filter(F.col("_total") > limit))
    joined = with_summary(rows, large, F.col(group) == F.col("_group"))
    return joined.withColumn("blocks", F.coalesce(F.ceil(F.col("_total") / F.lit(limit)), F.lit(1))).drop("_group", "_total")


def _cells(blocks: Column, key: Column) -> Column:
    """The pairs of blocks in which a row takes part when its group is split into ``blocks``."""
    own = F.pmod(F.xxhash64(key), blocks)
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda o: F.least(own, o) * blocks + F.greatest(own, o))


def _edges(batches: Iterable[pa.RecordBatch], work: Callable[[pa.Table, np.ndarray], tuple]) -> Iterator[pa.RecordBatch]:
    """The edges that ``work`` finds in whole groups of sorted rows, equal in their first two columns."""
    for rows, bounds in whole_groups(batches, 2):
        yield pa.RecordBatch.from_arrays([pa.array(ends) for ends in work(rows, bounds)], names=["a", "b"])


def _estimated_links(least: float) -> Callable:
    def work(rows: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stars that join, within each group, all sets connected by pairs estimated at ``least`` or more."""
        ids = rows.column(2).to_numpy()
        bits = np.frombuffer(b"".join(rows.column(3).to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
        end = np.repeat(bounds[1:], np.diff(bounds))
        root = np.arange(len(ids))
        left = np.flatnonzero(end - root > 1)
        step = 1
        while len(left):
            apart = left[root[left] != root[left + step]]
            a = apart[estimate(bits[apart], bits[apart + step]) >= least]
            b = a + step
            while len(a):
                high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
                open_ = root[a] != root[b]
                a, b = a[open_], b[open_]
            step += 1
            left = left[left + step < end[left]]
        joined = root != np.arange(len(ids))
        return ids[joined], ids[root[joined]]

    return work


def _exact_links(percent: int) -> Callable:
    def work(rows: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stars that join, within each group, all sets connected by links on the full sets."""
        ids, lists = rows.column(2).to_numpy(), rows.column(3).combine_chunks()
        starts, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        edges = []
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            cuts = starts[first : last + 1] - starts[first]
            names, places = np.unique(values[starts[first] : starts[last]], return_inverse=True)
            size, seen = np.diff(cuts), np.zeros(len(names), dtype=bool)
            waiting = np.arange(last - first)
            while len(waiting) > 1:
                root, waiting = waiting[0], waiting[1:]
                reached = [root]
                while reached and len(waiting):
                    one = reached.pop()
                    own = places[cuts[one] : cuts[one + 1]]
                    seen[own] = True
                    lengths = size[waiting]
                    ends = np.cumsum(lengths)
                    at = np.repeat(cuts[waiting] - ends + lengths, lengths) + np.arange(ends[-1])
                    common = np.add.reduceat(seen[places[at]].astype(np.int64), ends - lengths)
                    seen[own] = False
                    linked = 100 * common >= percent * (lengths + size[one] - common)
                    reached.extend(waiting[linked])
                    edges.extend((ids[first + i], ids[first + root]) for i in waiting[linked])
                    waiting = waiting[~linked]
        found = np.array(edges, dtype=np.int64).reshape(-1, 2)
        return found[:, 0], found[:, 1]

    return work


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``kept``) for every row of ``docs``.

    Two texts are linked if their sets of ``width``-word shingles, A to Z
    lower-cased, share at least ``percent`` percent of their union. A component
    is named by its smallest doc_id, and the row that has it is ``kept``.
    Null texts and texts without words have no shingles and are linked with
    nothing. Rows with equal texts are always linked; of rows that repeat a
    doc_id, all are kept or none. A null doc_id takes no part: it is kept, in no component.
    Ids are whole numbers; any other doc_id is an error.
    A ``percent`` too low for the hash functions to find every link, below 11, is an error.
    """
    n_bands, band_rows, least = candidate_rule(percent)
    signed = materialized(fingerprints(docs, width, n_bands, band_rows))
    same = ["set_a", "set_b", "n_shingles"]
    classes = materialized(
        signed.filter("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    )
    clusters = _clusters(classes, least)
    links = _confirmed(docs, classes, clusters, percent, width)
    named = classes.join(connected_components(links), F.col("rep") == F.col("node"), "left")
    named = materialized(named.select(*same, F.coalesce("component", "rep").alias("component_id")))
    in_class = [F.col(f"d.{c}") == F.col(f"c.{c}") for c in same]
    joined = with_summary(signed.alias("d"), named.alias("c"), in_class[0] & in_class[1] & in_class[2])
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "d.n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """The rows of ``docs`` to keep, unchanged: one of each component, and every row without a doc_id.

    Rows that repeat a doc_id count as one only if their texts are equal too;
    each further text of a doc_id is compared like a document of its own.
    """
    hashed = F.xxhash64("text")
    ids = docs.filter("doc_id is not null").groupBy(F.col("doc_id").alias("_id"))
    ids = ids.agg(F.count("*").alias("_rows"), F.min(hashed).alias("_first"))
    repeated = materialized(ids.filter("_rows > 1").select("_id", "_first"))
    several = not repeated.isEmpty()
    key = F.col("doc_id").cast("long")
    rows = docs
    if several:
        rows = with_summary(docs, repeated, F.col("doc_id") == F.col("_id"))
        key = F.when(hashed != F.col("_first"), F.xxhash64("doc_id", "text")).otherwise(key)
    rows = rows.withColumn("_key", key)
    found = near_duplicates(rows.select(F.col("_key").alias("doc_id"), "text"), percent, width)
    dropped = materialized(found.filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct())
    left = with_summary(rows, dropped, F.col("_key") == F.col("_dropped"), "left_anti")
    if several:
        left = left.filter("_id is null").union(left.filter("_id is not null").dropDuplicates(["_key"]))
    return left.select(docs.columns)


def _clusters(classes: DataFrame, least: float) -> DataFrame:
    """Clusters (``node``, ``component``) of sets connected by candidate pairs estimated at ``least`` or more."""
    keyed = classes.select(F.explode("bands").alias("key"), "rep")
    split = _with_blocks(keyed, "key", F.lit(1), BLOCK_SETS)
    dealt = split.select("key", F.explode(_cells(F.col("blocks"), F.col("rep"))).alias("cell"), "rep")
    shared = dealt.withColumn("n", F.count("*").over(Window.partitionBy("key", "cell"))).filter("n > 1")
    rows = shared.join(classes.select("rep", "bits"), "rep").select("key", "cell", "rep", "bits")
    rows = rows.repartition("key", "cell").sortWithinPartitions("key", "cell", "rep")
    work = _estimated_links(least)
    return connected_components(rows.mapInArrow(lambda batches: _edges(batches, work), "a long, b long"))


def _confirmed(docs: DataFrame, classes: DataFrame, clusters: DataFrame, percent: int, width: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect exactly the sets of each cluster that links on the full sets connect."""
    members = clusters.join(classes.select("rep", "n_shingles"), F.col("node") == F.col("rep"))
    members = members.select("component", F.col("rep").alias("member"), "n_shingles")
    members = materialized(_with_blocks(members, "component", F.col("n_shingles"), BLOCK_SHINGLES).drop("n_shingles"))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in chunks(batch.column(3)):
                shingles, bounds = shingle_sets(data, offsets, width)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
                left = [column.slice(start, end - start) for column in batch.columns[:3]]
                yield pa.RecordBatch.from_arrays([*left, lists], names=["component", "blocks", "rep", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
    chosen = with_summary(texts, members, F.col("rep") == F.col("member"), "inner")
    full = chosen.select("component", "blocks", "rep", "text").mapInArrow(
        sets, "component long, blocks long, rep long, shingles array<long>"
    )
    rows = full.select("component", F.explode(_cells(F.col("blocks"), F.col("rep"))).alias("cell"), "rep", "shingles")
    rows = rows.repartition("component", "cell").sortWithinPartitions("component", "cell", "rep")
    work = _exact_links(percent)
    return rows.mapInArrow(lambda batches: _edges(batches, work), "a long, b long")
