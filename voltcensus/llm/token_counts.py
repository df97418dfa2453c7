"""Token counts by greedy longest match, without building the tokens.

The vocabulary becomes a trie whose nodes also say, for the moment when the
text leaves the trie there, how many longest-match tokens the text read so far
gives off and where reading goes on (Song et al., 2021). Every byte of a text is
then read once, however long the vocabulary's pieces are, and only a number
is kept for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from voltcensus.llm.subwords import Vocabulary, split_units
from voltcensus.llm.word_arrays import chunks


@dataclass
class Automaton:
    """Children by sorted (node, byte) key; per node the tokens given off on a mismatch, where to go on, and those left at a word's end."""

    keys: np.ndarray
    children: np.ndarray
    popped: np.ndarray
    fail: np.ndarray
    final: np.ndarray

    def step(self, nodes: np.ndarray, read: np.ndarray) -> np.ndarray:
        """The child of each node for the byte read, or -1."""
        key = nodes * 256 + read
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.children[at], -1)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Longest-match tokens of each range of ``data``, all ranges read in step."""
        order = np.argsort(starts - ends, kind="stable")
        starts, size = starts[order], (ends - starts)[order]
        node, tokens = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        longer = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0))
        for place, n in enumerate(longer):
            read = data[starts[:n] + place].astype(np.int64)
            waiting = np.arange(n)
            while len(waiting):
                child = self.step(node[waiting], read[waiting])
                moved = child >= 0
                node[waiting[moved]] = child[moved]
                waiting = waiting[~moved]
                tokens[waiting] += self.popped[node[waiting]]
                node[waiting] = self.fail[node[waiting]]
        out = np.empty(len(starts), dtype=np.int64)
        out[order] = tokens + self.final[node]
        return out


def build_automaton(vocabulary: Vocabulary) -> Automaton:
    """The automaton of all pieces without inner spaces; since every single byte is one, some token always matches."""
    children: list[dict[int, int]] = [{}]
    whole = [False]
    for piece in vocabulary.pieces:
        if b" " in piece[1:]:
            continue
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                whole.append(False)
            node = children[node][byte]
        whole[node] |= node > 0
    popped, fail, final = ([0] * len(children) for _ in range(3))
    level = [(0, byte, child) for byte, child in children[0].items()]
    while level:
        for parent, byte, node in level:
            if whole[node]:
                popped[node], fail[node] = 1, 0
            else:
                popped[node], back = popped[parent], fail[parent]
                while byte not in children[back]:
                    popped[node] += popped[back]
                    back = fail[back]
                fail[node] = children[back][byte]
            final[node] = popped[node] + final[fail[node]]
        level = [(node, byte, child) for _, _, node in level for byte, child in children[node].items()]
    edges = sorted((node * 256 + byte, child) for node, own in enumerate(children) for byte, child in own.items())
    keys, targets = np.array(edges, dtype=np.int64).T
    return Automaton(np.ascontiguousarray(keys), np.ascontiguousarray(targets), *map(np.array, (popped, fail, final)))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``: the greedy longest-match pieces of the whole text.

    Pieces do not span white space, a text is read as if a space came before
    it, and characters without a piece count one token a byte. Null and empty
    texts have none. A column of ``docs`` named ``n_tokens`` is replaced.
    """
    rest = docs.drop("text", "n_tokens")
    names = [*rest.columns, "n_tokens"]
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in chunks(batch.column(len(names) - 1)):
                units = split_units(data, offsets)
                sums = np.concatenate([[0], np.cumsum(shared.value.count(units.data, units.starts, units.ends)[units.uses])])
                left = [column.slice(start, end - start) for column in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*left, pa.array(np.diff(sums[units.first]))], names=names)

    return docs.select(*rest.columns, "text").mapInArrow(count, StructType(list(rest.schema.fields)).add("n_tokens", "long"))
