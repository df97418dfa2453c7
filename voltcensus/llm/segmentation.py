"""Sampled subword encodings of texts without replacement, and their decoding.

Each text gets several distinct segmentations, drawn as the top k of all its
segmentations after adding Gumbel noise to their log-probabilities. They are
found by an A-star search from the top (Maddison et al., 2014; Kool et al.,
2019): the largest perturbed value of a set of segmentations can be drawn
without listing them, so a search node stands for all segmentations that leave
a known one at a given word, and only the best node is opened. All draws depend
on the seed and the row's key, never on how rows are spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltcensus.llm.subwords import Lattice, Matcher, Vocabulary, build_lattice, split_units
from voltcensus.llm.word_arrays import BASE, BYTE_CODES, chunks, gather, mix, stable_order

SAMPLE_BYTES = 1 << 19
NEGLIGIBLE = 50.0
"""Segmentations that leave a known one after words of a chance of e**-50 together are not searched."""


def _unit_interval(state: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, from mixed 64-bit values."""
    return ((state >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def _draws(key: np.uint64, number: int, n: int) -> np.ndarray:
    """``n`` numbers between 0 and 1 that depend on a text's key and the series' number alone."""
    series = np.array([number + 1], dtype=np.uint64) * BYTE_CODES[100]
    return _unit_interval(mix((key ^ series) + np.arange(1, n + 1, dtype=np.uint64) * BASE))


class Choices:
    """The lattice's edges by the place where they end, with the chance that a segmentation arrives by each.

    ``likely`` holds one segmentation of each unit, by the best edge into every
    place from its end; most draws need no more than a look at its chance.
    """

    def __init__(self, lattice: Lattice) -> None:
        order = stable_order(lattice.ends)
        self.starts, self.ids = lattice.starts[order], lattice.ids[order]
        ends = lattice.ends[order]
        heads = np.flatnonzero(np.append(True, ends[1:] != ends[:-1])[: len(ends)])
        size = np.diff(np.append(heads, len(ends)))
        self.chance = np.exp(lattice.before[self.starts] + lattice.logs[order] - lattice.before[ends])
        self.sums = np.cumsum(self.chance)
        self.first, self.size, self.best = np.zeros((3, len(lattice.before)), dtype=np.int64)
        self.first[ends[heads]], self.size[ends[heads]] = heads, size
        self.origins, self.finals = lattice.origins, lattice.finals
        if len(heads):
            top = np.flatnonzero(self.chance == np.repeat(np.maximum.reduceat(self.chance, heads), size))
            self.best[ends[top]] = top
        self.likely, self.rest = self._likely()

    def _likely(self) -> tuple[Sample, np.ndarray]:
        """Each unit's likely segmentation, and at its places the chance of what remains of it."""
        at, left, steps = self.finals, np.arange(len(self.finals)), []
        rest = np.zeros(len(self.first))
        rest[self.origins] = 1.0
        while len(left):
            edge = self.best[at]
            steps.append((left, at, edge))
            going = self.starts[edge] > self.origins[left]
            at, left = self.starts[edge[going]], left[going]
        for _, at, edge in reversed(steps):
            rest[at] = self.chance[edge] * rest[self.starts[edge]]
        count, logs = np.zeros(len(self.finals), dtype=np.int64), np.zeros(len(self.finals))
        for left, _, edge in steps:
            count[left] += 1
            logs[left] += np.log(self.chance[edge])
        bounds = np.concatenate([[0], np.cumsum(count)])
        ids = np.empty(bounds[-1], dtype=np.int32)
        for step, (left, _, edge) in enumerate(steps):
            ids[bounds[left + 1] - 1 - step] = self.ids[edge]
        return Sample(ids, bounds, logs), rest

    def draw(self, units: np.ndarray, keys: np.ndarray, places: np.ndarray, sample: int) -> Sample:
        """One segmentation for each use of a unit.

        It is the likely one by that one's chance, and else drawn backwards
        from the unit's end with the likely one left out: as long as the draw
        follows it, the chance of its remainder is cut from the range.
        """
        state = mix(keys + places.astype(np.uint64) * BASE + BYTE_CODES[sample])
        usual = _unit_interval(state) < self.rest[self.finals[units]]
        count = np.where(usual, np.diff(self.likely.bounds)[units], 0)
        log = np.where(usual, self.likely.logs[units], 0.0)
        left, steps = np.flatnonzero(~usual), []
        at, along = self.finals[units[left]], np.ones(len(left), dtype=bool)
        while len(left):
            best, first = self.best[at], self.first[at]
            low = self.sums[first] - self.chance[first]
            draw = _unit_interval(mix(state[left] + np.array([len(steps) + 1], dtype=np.uint64) * BASE))
            shifted = (self.sums[best] - low + draw * (1 - self.rest[at])) % 1.0
            edge = np.searchsorted(self.sums, low + np.where(along, shifted, draw))
            edge = np.clip(edge, first, first + self.size[at] - 1)
            steps.append((left, self.ids[edge]))
            count[left] += 1
            log[left] += np.log(self.chance[edge])
            at = self.starts[edge]
            going = at > self.origins[units[left]]
            at, left, along = at[going], left[going], (along & (edge == best))[going]
        bounds = np.concatenate([[0], np.cumsum(count)])
        ids = np.empty(bounds[-1], dtype=np.int32)
        size = count[usual]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        from_ = np.repeat(self.likely.bounds[units[usual]], size) + inside
        ids[np.repeat(bounds[:-1][usual], size) + inside] = self.likely.ids[from_]
        for step, (which, pieces) in enumerate(steps):
            ids[bounds[which + 1] - 1 - step] = pieces
        return Sample(ids, bounds, log)

    def _into(self, at: int) -> tuple[list[int], list[float], list[int]]:
        """The few edges into a place, as plain lists: piece ids, chances and where they start."""
        edges = slice(int(self.first[at]), int(self.first[at] + self.size[at]))
        return self.ids[edges].tolist(), self.chance[edges].tolist(), self.starts[edges].tolist()

    def trace(self, unit: int, ids: np.ndarray) -> Known:
        """A segmentation of ``unit`` backwards, with the chance of what remains of it after each step."""
        at, back, rest = self.finals[unit], ids[::-1].tolist(), [1.0]
        chances = []
        for piece in back:
            pieces, chance, starts = self._into(at)
            edge = pieces.index(piece)
            chances.append(chance[edge])
            at = starts[edge]
        for chance in reversed(chances):
            rest.append(rest[-1] * chance)
        return Known(back, rest[::-1])

    def draw_other(self, unit: int, known: list[Known], draws: np.ndarray) -> tuple[np.ndarray, float]:
        """A segmentation of ``unit`` that is not among ``known``, and its log-probability."""
        at, ids, log = self.finals[unit], [], 0.0
        while at > self.origins[unit]:
            pieces, chance, starts = self._into(at)
            weight = list(chance)
            for other in known:
                edge = pieces.index(other.back[len(ids)])
                weight[edge] = max(weight[edge] - chance[edge] * other.rest[len(ids) + 1], 0.0)
            left, edge = draws[len(ids)] * sum(weight), 0
            while edge < len(weight) - 1 and left >= weight[edge]:
                left -= weight[edge]
                edge += 1
            known = [o for o in known if o.back[len(ids)] == pieces[edge]]
            ids.append(pieces[edge])
            log += math.log(chance[edge])
            at = starts[edge]
        return np.array(ids[::-1], dtype=np.int32), log


@dataclass
class Known:
    """A segmentation's piece ids from its end, and the chance of what remains after each number of them."""

    back: list[int]
    rest: list[float]


@dataclass
class Sample:
    """Piece ids of each use of a unit, ``ids[bounds[i]:bounds[i + 1]]``, and the log-probability of each."""

    ids: np.ndarray
    bounds: np.ndarray
    logs: np.ndarray


def _below(location: np.ndarray, limit: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Gumbel values at ``location``, given that none exceeds ``limit``."""
    with np.errstate(divide="ignore"):
        return -np.logaddexp(-limit, np.log(-np.log(draws)) - location)


def _others(logs: np.ndarray) -> np.ndarray:
    """Log-probability of everything but segmentations with these log-probabilities."""
    with np.errstate(divide="ignore"):
        return np.log(np.maximum(-np.expm1(logs), 0.0))


@dataclass
class Path:
    """A text's segmentation: piece ids by unit, its nodes' values, and segmentations known at each opened node."""

    ids: np.ndarray
    bounds: np.ndarray
    logs: np.ndarray
    values: np.ndarray
    known: dict[int, list[Known]]


def sample_text(choices: Choices, units: np.ndarray, free: list[Path], top: float, key: np.uint64) -> tuple[list[Path], float]:
    """The best ``len(free)`` segmentations of one text, and the perturbed value of the best one left out.

    ``free[s]`` holds an unconditional draw for sample s; ``top`` is the largest perturbed value.
    """
    found: list[Path] = []
    value, parent, turn = top, None, 0
    for number, path in enumerate(free):
        if number:
            best = max(range(len(found)), key=lambda i: found[i].values.max(initial=-np.inf))
            parent = found[best]
            turn = int(parent.values.argmax())
            value = float(parent.values[turn])
            unit = int(units[turn])
            if turn not in parent.known:
                parent.known[turn] = [choices.trace(unit, parent.ids[parent.bounds[turn] : parent.bounds[turn + 1]])]
            known = parent.known[turn]
            draws = _draws(key, 2 * number, choices.finals[unit] - choices.origins[unit] + 1)
            ids, log = choices.draw_other(unit, known, draws)
            known.append(choices.trace(unit, ids))
            head, tail = parent.bounds[turn], path.bounds[turn + 1]
            sizes = np.concatenate([np.diff(parent.bounds[: turn + 1]), [len(ids)], np.diff(path.bounds[turn + 1 :])])
            path.ids = np.concatenate([parent.ids[:head], ids, path.ids[tail:]])
            path.bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            path.logs = np.concatenate([parent.logs[:turn], [log], path.logs[turn + 1 :]])
            left = 1.0 - sum(other.rest[0] for other in known)
            rest = np.log(left) if left > 1e-12 else -np.inf
            parent.values[turn] = _below(parent.logs[:turn].sum() + rest, value, draws[-1:])[0]
        sums = np.cumsum(path.logs) - path.logs
        near = int(np.searchsorted(-sums, NEGLIGIBLE))
        path.values = _below(sums[:near] + _others(path.logs[:near]), value, _draws(key, 2 * number + 1, near))
        if number:
            path.values[: turn + 1] = -np.inf
        found.append(path)
        if max(p.values.max(initial=-np.inf) for p in found) == -np.inf:
            break
    return found, max(p.values.max(initial=-np.inf) for p in found)


def encode(docs: DataFrame, vocabulary: Vocabulary, key: str | list[str], samples: int = 2, seed: int = 17) -> DataFrame:
    """``docs`` without ``text``, one row for each of up to ``samples`` distinct segmentations of the text.

    Adds ``sample`` (from 0), ``ids`` (piece ids), ``log_prob`` and
    ``log_inclusion``: the log-probabilities that one draw gives this
    segmentation, and that it is among the samples given the best value left
    out; weights of exp(log_prob - log_inclusion) make unbiased estimates. A
    text with fewer segmentations gives all of them, but for any whose chances
    together are below one in 10**12. Null and empty texts give
    one without pieces. Rows with equal ``key`` columns and texts give equal samples.
    Columns of ``docs`` named like the new ones are replaced.
    """
    added = ["sample", "ids", "log_prob", "log_inclusion"]
    keys = [key] if isinstance(key, str) else key
    rest = docs.drop("text", *added)
    names, width = [*rest.columns, *added], len(rest.columns)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(shared.value)
        for batch in batches:
            row_keys = batch.column(width).to_numpy().view(np.uint64)
            for start, end, data, offsets in chunks(batch.column(width + 1), SAMPLE_BYTES):
                units = split_units(data, offsets)
                choices = Choices(build_lattice(matcher, units))
                keys = row_keys[start:end]
                n = np.diff(units.first)
                places = np.arange(len(units.uses)) - np.repeat(units.first[:-1], n)
                free = [choices.draw(units.uses, np.repeat(keys, n), places, s) for s in range(samples)]
                tops = -np.log(-np.log(_unit_interval(mix(keys))))
                rows, paths, limits = [], [], []
                for text, (a, b) in enumerate(zip(units.first[:-1], units.first[1:], strict=True)):
                    own = [
                        Path(f.ids[f.bounds[a] : f.bounds[b]], f.bounds[a : b + 1] - f.bounds[a], f.logs[a:b], f.logs[:0], {})
                        for f in free
                    ]
                    found, limit = sample_text(choices, units.uses[a:b], own, tops[text], keys[text])
                    rows += [text] * len(found)
                    paths += found
                    limits += [limit] * len(found)
                logs = np.array([p.logs.sum() for p in paths])
                included = _others(-np.exp(np.minimum(logs - np.array(limits), 700.0)))
                tiny = logs - np.array(limits) < -30
                included[tiny] = (logs - np.array(limits))[tiny]
                rows = np.array(rows)
                bounds = np.concatenate([[0], np.cumsum([len(p.ids) for p in paths])]).astype(np.int32)
                ids = np.concatenate([p.ids for p in paths]).astype(np.int32)
                order = np.arange(len(rows)) - np.searchsorted(rows, rows)
                left = [column.slice(start, end - start).take(pa.array(rows)) for column in batch.columns[:width]]
                made = [
                    pa.array(order.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)),
                    pa.array(logs),
                    pa.array(included),
                ]
                yield pa.RecordBatch.from_arrays([*left, *made], names=names)

    made = StructType.fromDDL("sample int, ids array<int>, log_prob double, log_inclusion double")
    schema = StructType([*rest.schema.fields, *made.fields])
    keyed = docs.select(*rest.columns, F.xxhash64(F.lit(seed), *keys).alias("_key"), "text")
    return keyed.mapInArrow(sample, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``text``, restored exactly from ``ids`` (null ids give an empty text), in place of ``ids``."""
    rest = encoded.drop("text", "ids")
    names = [*rest.columns, "text"]
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.pieces
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        starts = ends - [len(p) for p in pieces]
        for batch in batches:
            for row in range(0, len(batch), 256):  # long texts: a few rows at a time bound the buffers
                part = batch.slice(row, 256)
                lists = part.column(len(names) - 1)
                ids = lists.flatten().to_numpy()
                cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                begins = starts[ids]
                begins[cuts[:-1][np.diff(cuts) > 0]] += 1  # the space before the text
                text, bounds = gather(data, begins, ends[ids])
                offsets = pa.py_buffer(bounds[cuts].astype(np.int32))
                restored = pa.Array.from_buffers(pa.string(), len(part), [None, offsets, pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], restored], names=names)

    ids = F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    return encoded.select(*rest.columns, ids).mapInArrow(join, StructType(list(rest.schema.fields)).add("text", "string"))
