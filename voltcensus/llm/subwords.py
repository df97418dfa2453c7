"""Subword lattices of many texts at once over an existing SentencePiece vocabulary.

A text is cut before every white-space character, and no piece crosses a cut,
so the lattice of a text is the chain of the lattices of these units. Units
repeat a lot; each distinct one is matched against the vocabulary once per
chunk of texts. Before its first unit every text gets one space, as
SentencePiece does, and characters without a piece of their own are spelled in
byte pieces, so every text can be restored exactly from its pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

from voltcensus.llm.word_arrays import BASE, BYTE_CODES, IS_WORD, RangeHash, stable_order

SPACE_MARK = "▁"
"""How the vocabulary writes a space. The character itself, in a text, is spelled in bytes."""
ZIPF_SHIFT = 2.7
FILTER_BITS = 22


@dataclass
class Vocabulary:
    """Pieces as UTF-8 bytes by id, and their log-probabilities; ids of single-byte pieces by byte."""

    pieces: list[bytes]
    logs: np.ndarray
    byte_ids: np.ndarray

    def with_logs(self, logs: np.ndarray) -> Vocabulary:
        return Vocabulary(self.pieces, logs, self.byte_ids)


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file that has byte pieces.

    Scores of unigram models are log-probabilities. Those of merge-based models
    only rank the pieces; a piece's probability then follows its rank by Zipf's
    law, with characters that no merge made in the last rank. Control and
    unknown pieces get none and are never matched.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = np.full(256, -1)
    pieces = []
    for i in ids:
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            byte_ids[value] = i
            pieces.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            pieces.append(model.id_to_piece(i).replace(SPACE_MARK, " ").encode())
    if (byte_ids < 0).any():
        raise ValueError("the vocabulary lacks byte pieces")
    scores = np.array([model.get_score(i) for i in ids])
    plain = np.array([bool(p) for p in pieces])
    plain[byte_ids] = False
    if np.array_equal(scores[plain], np.round(scores[plain])):
        scores = -np.log(ZIPF_SHIFT + np.minimum(-scores, len(scores)))
    scores[byte_ids] = scores[plain].min()
    plain[byte_ids] = True
    scores[~plain] = -np.inf
    return Vocabulary(pieces, scores - np.log(np.exp(scores[plain]).sum()), byte_ids)


class Matcher:
    """Finds the pieces that start at each place of a buffer."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        spelled = set(vocabulary.byte_ids.tolist())
        # Units have white space at their start alone, so no piece with a space further on is ever needed,
        # and without those none can match from one unit into the next.
        whole = [i for i, p in enumerate(vocabulary.pieces) if p and b" " not in p[1:] and i not in spelled]
        data = np.frombuffer(b"".join(vocabulary.pieces[i] for i in whole), dtype=np.uint8)
        sizes = np.array([len(vocabulary.pieces[i]) for i in whole])
        ends = np.cumsum(sizes)
        hashes = RangeHash(data).of(ends - sizes, ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(whole)[order]
        self.longest = sizes.max()
        begins, every = ends - sizes, RangeHash(data)
        self.place = np.full(1 << FILTER_BITS, -1, dtype=np.int32)
        self.place[self._short(self.hashes)] = np.arange(len(order))
        self.prefix = np.zeros(1 << FILTER_BITS, dtype=bool)
        for size in range(1, self.longest):  # what longer pieces begin with
            longer = begins[sizes > size]
            self.prefix[self._short(every.of(longer, longer + size))] = True

    @staticmethod
    def _short(hashes: np.ndarray) -> np.ndarray:
        return (hashes * BASE) >> np.uint64(64 - FILTER_BITS)

    def match(self, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (start, end, piece id) in the buffer of ``units``, byte pieces where a character has no piece."""
        sums = RangeHash(units.data)
        at, found = np.arange(len(units.data)), []
        for size in range(1, self.longest + 1):
            at = at[: np.searchsorted(at, len(units.data) - size, side="right")]
            hashes = sums.of(at, at + size)
            short = self._short(hashes)
            place = self.place[short]
            hit = np.flatnonzero(place >= 0)
            place, wanted = place[hit], hashes[hit]
            other = np.flatnonzero(self.hashes[place] != wanted)  # two pieces may share a short hash
            place[other] = np.minimum(np.searchsorted(self.hashes, wanted[other]), len(self.hashes) - 1)
            same = self.hashes[place] == wanted
            found.append((at[hit[same]], np.full(same.sum(), size), self.ids[place[same]]))
            at = at[self.prefix[short]]
        starts, sizes, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        lead = np.flatnonzero((units.data & 0xC0) != 0x80)
        char = np.cumsum((units.data & 0xC0) != 0x80) - 1
        char_size = np.diff(np.append(lead, len(units.data)))
        covered = np.zeros(len(lead), dtype=bool)
        own = char[starts]
        covered[own[sizes == char_size[own]]] = True
        spelled = np.flatnonzero(~covered[char]) if len(char) else char
        return (
            np.concatenate([starts, spelled]),
            np.concatenate([starts + sizes, spelled + 1]),
            np.concatenate([ids, self.vocabulary.byte_ids[units.data[spelled]]]),
        )


@dataclass
class Units:
    """Distinct units, one after another in ``data``; text t uses ``uses[first[t]:first[t + 1]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    uses: np.ndarray
    first: np.ndarray


def split_units(data: bytes, offsets: np.ndarray) -> Units:
    """The units of texts that lie one after another in ``data``; an empty text has none."""
    text = np.frombuffer(data, dtype=np.uint8)
    begins = np.frombuffer(data.translate(IS_WORD), dtype=np.int8) == 0
    opening = offsets[:-1][np.diff(offsets) > 0]
    begins[opening] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(text))[: len(starts)]
    opens = np.zeros(len(text), dtype=bool)
    opens[opening] = True
    opens = opens[starts]
    hashes = RangeHash(text).of(starts, ends)
    hashes[opens] = hashes[opens] * BASE + BYTE_CODES[32]
    _, chosen, uses = np.unique(hashes, return_index=True, return_inverse=True)
    begin = starts[chosen] - opens[chosen]
    size = ends[chosen] - begin
    bounds = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], size)
    buffer = text[np.maximum(at, 0)]
    buffer[bounds[:-1][opens[chosen]]] = 32
    return Units(buffer, bounds[:-1], bounds[1:], uses, np.searchsorted(starts, offsets))


@dataclass
class Lattice:
    """All segmentations of some units, as edges sorted by where they end.

    ``before[i]`` is the log-probability of all ways to reach place i from the
    start of its unit; place ``unit end`` of a unit lies one above its last
    byte, so places count one more than bytes in each unit.
    """

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    logs: np.ndarray
    before: np.ndarray
    origins: np.ndarray
    finals: np.ndarray


def build_lattice(matcher: Matcher, units: Units) -> Lattice:
    """The lattice of each distinct unit, with forward log-probabilities."""
    starts, ends, ids = matcher.match(units)
    number = np.repeat(np.arange(len(units.starts)), units.ends - units.starts)
    unit = number[starts]
    logs = matcher.vocabulary.logs[ids]
    depth = starts - units.starts[unit]
    order = stable_order(depth)
    starts, ends, ids, logs, depth = starts[order] + unit[order], ends[order] + unit[order], ids[order], logs[order], depth[order]
    origins = units.starts + np.arange(len(units.starts))
    before = np.full(len(units.data) + len(units.starts), -np.inf)
    before[origins] = 0.0
    cuts = np.searchsorted(depth, np.arange(depth[-1] + 2)) if len(depth) else [0]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):  # edges from one depth all end at different places
        to = ends[a:b]
        before[to] = np.logaddexp(before[to], before[starts[a:b]] + logs[a:b])
    return Lattice(starts, ends, ids, logs, before, origins, units.ends + np.arange(len(units.ends)))


def expected_counts(lattice: Lattice, weights: np.ndarray, pieces: int) -> np.ndarray:
    """How often each piece occurs on average in segmentations drawn for each unit, times the unit's weight."""
    after = np.full(len(lattice.before), -np.inf)
    after[lattice.finals] = 0.0
    share = np.zeros(len(lattice.before))
    spans = np.diff(np.append(lattice.origins, len(lattice.before)))
    share[:] = np.repeat(weights, spans)
    depth = lattice.starts - np.repeat(lattice.origins, spans)[lattice.starts]
    cuts = np.searchsorted(depth, np.arange(depth[-1] + 2)) if len(depth) else [0]
    for a, b in zip(cuts[-2::-1], cuts[:0:-1], strict=True):
        part = np.argsort(lattice.starts[a:b], kind="stable")
        start = lattice.starts[a:b][part]
        value = after[lattice.ends[a:b][part]] + lattice.logs[a:b][part]
        if len(start):
            heads = np.flatnonzero(np.append(True, start[1:] != start[:-1]))
            after[start[heads]] = np.logaddexp.reduceat(value, heads)
    total = np.repeat(lattice.before[lattice.finals], spans)
    passed = np.exp(lattice.before[lattice.starts] + lattice.logs + after[lattice.ends] - total[lattice.starts])
    return np.bincount(lattice.ids, weights=passed * share[lattice.starts], minlength=pieces)
