"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts becomes one byte buffer, and words are ranges of it. Because
prefix sums of a polynomial give the hash of any range in constant time, words,
word sequences and substrings of words are hashed without building strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_CODES = np.random.default_rng(1).integers(1, 2**64, 256, dtype=np.uint64)
SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_WORD = bytes(0 if b in SPACE else 1 for b in range(256))
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

CHUNK_BYTES = 4 << 20
"""Texts are worked on in chunks of about this many bytes; a longer text is a chunk of its own."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stable_order(values: np.ndarray) -> np.ndarray:
    """What ``np.argsort`` gives for numbers from 0, by 16 bits at a time, for which numpy sorts in linear time."""
    order = np.argsort((values & 0xFFFF).astype(np.uint16), kind="stable")
    shift = 16
    while len(values) and values.max() >> shift:
        order = order[np.argsort((values[order] >> shift & 0xFFFF).astype(np.uint16), kind="stable")]
        shift += 16
    return order


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of ``base`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of some texts: ``data[starts[i]:ends[i]]``, those of text t from ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every batch and process."""
        return mix(RangeHash(self.data).of(self.starts, self.ends))


class RangeHash:
    """Hashes of ranges of one buffer of bytes or code points, equal for equal contents."""

    _up = _down = powers(BASE, 0)

    def __init__(self, data: np.ndarray) -> None:
        n = len(data) + 1
        if len(RangeHash._up) < n:
            size = 1 << (n - 1).bit_length()
            RangeHash._up, RangeHash._down = powers(BASE, size), powers(INVERSE, size)
        self.sums = np.zeros(n, dtype=np.uint64)
        codes = BYTE_CODES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + BASE)
        np.cumsum(codes * RangeHash._up[: n - 1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * RangeHash._down[starts]


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of ``data`` copied one after another, and where each begins, with the total length last."""
    size = ends - starts
    bounds = np.concatenate([[0], np.cumsum(size)])
    return data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], size)], bounds


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes as (first text, end, bytes, offsets in them); null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        low, high = int(offsets[start]), int(offsets[end])
        data = buffers[2].slice(low, high - low).to_pybytes() if high > low else b""
        yield start, end, data, offsets[start : end + 1] - low
        start = end


def split_words(data: bytes, offsets: np.ndarray, lower: bool = False) -> Words:
    """The words of texts that lie one after another in ``data``, A to Z lower-cased if asked."""
    inside = np.frombuffer(data.translate(IS_WORD), dtype=np.int8)
    edge = np.diff(inside, prepend=np.int8(0), append=np.int8(0)) != 0
    begins = np.zeros(len(edge), dtype=bool)
    begins[:-1] = edge[:-1] & (inside == 1)
    ends = edge.copy()
    ends[:-1] &= inside == 0
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts - 1] == 1)]
    begins[cuts] = True
    ends[cuts] = True
    starts = np.flatnonzero(begins)
    buffer = np.frombuffer(data.translate(LOWER) if lower else data, dtype=np.uint8)
    return Words(buffer, starts, np.flatnonzero(ends), np.searchsorted(starts, offsets))
