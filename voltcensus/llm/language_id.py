"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney model over the letters of words,
lower-cased and padded with a boundary, kept as sorted arrays of hashed n-grams
with their log-probabilities. A text goes to the language with the lowest
cross-entropy per character, and is rejected if even that is higher than texts
of the language, of that length, have.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltcensus.llm.tables import materialized, with_summary
from voltcensus.llm.word_arrays import RangeHash, chunks

ORDER = 5
TRAINING_TEXTS = 1000
"""About this many texts of each language, at random, train its model, and half as many calibrate it."""
UNKNOWN_LETTERS = 200
"""Letters that a model is taken not to have seen, sharing the weight of unseen ones."""
TOLERANCE, SPREAD = 0.5, 6.0
"""A text is rejected this many nats per character, plus this many standard deviations of texts of its length,
above the mean cross-entropy of its language's calibration texts."""
DECISIVE_LETTERS = 20
"""A prediction's score is its probability after this many characters of average likelihood."""


@cache
def letters() -> np.ndarray:
    """For each code point its lower-case letter's code point, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


@dataclass
class Spellings:
    """The distinct letter runs of some texts, each between two boundaries (0), and where texts use them."""

    hashes: RangeHash
    starts: np.ndarray
    ends: np.ndarray
    uses: np.ndarray
    first: np.ndarray


def spell(data: bytes, offsets: np.ndarray) -> Spellings:
    codes = np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    lead = (np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80
    bounds = np.concatenate([[0], np.cumsum(lead)])[offsets]
    lower = np.concatenate([letters()[codes], [0]]).astype(np.uint32)
    inside = lower != 0
    begins = inside & ~np.concatenate([[False], inside[:-1]])
    begins[bounds[:-1]] |= inside[bounds[:-1]]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(~inside)
    ends = stops[np.searchsorted(stops, starts)]
    ends = np.minimum(ends, np.append(starts[1:], len(lower)))
    _, chosen, uses = np.unique(RangeHash(lower).of(starts, ends), return_index=True, return_inverse=True)
    length = ends[chosen] - starts[chosen] + 2
    padded = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(padded[-1]) + np.repeat(starts[chosen] - padded[:-1] - 1, length)
    text = lower[np.clip(at, 0, len(lower) - 1)]
    text[padded[:-1]] = 0
    text[padded[1:] - 1] = 0
    return Spellings(RangeHash(text), padded[:-1], padded[1:], uses, np.searchsorted(starts, bounds))


@dataclass
class Model:
    """Per order the sorted n-gram hashes, their log-probabilities and the log-weights left to what follows them unseen."""

    grams: list[np.ndarray]
    logs: list[np.ndarray]
    rests: list[np.ndarray]
    mean: float = 0.0
    deviation: float = 0.0

    def score(self, spelled: Spellings, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-probability of the last letter of each range given the letters before it."""
        total = np.zeros(len(starts))
        left = np.arange(len(starts))
        starts = starts.copy()
        while len(left):
            size = ends[left] - starts[left]
            hashed = spelled.hashes.of(starts[left], ends[left])
            context = spelled.hashes.of(starts[left], ends[left] - 1)
            unseen = np.zeros(len(left), dtype=bool)
            for k in range(1, ORDER + 1):
                own = np.flatnonzero(size == k)
                at, found = _find(self.grams[k - 1], hashed[own])
                total[left[own[found]]] += self.logs[k - 1][at[found]]
                missed = own[~found]
                unseen[missed] = True
                if k > 1:
                    at, found = _find(self.grams[k - 2], context[missed])
                    total[left[missed[found]]] += self.rests[k - 2][at[found]]
                else:
                    total[left[missed]] += self.rests[-1][0]
            left = left[unseen & (size > 1)]
            starts[left] += 1
        return total


def _find(sorted_hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_hashes, wanted), max(len(sorted_hashes) - 1, 0))
    return at, (sorted_hashes[at] == wanted if len(sorted_hashes) else np.zeros(len(wanted), dtype=bool))


def fit(spelled: Spellings) -> Model:
    """Interpolated Kneser-Ney estimates with one discount per order."""
    uses = np.bincount(spelled.uses, minlength=len(spelled.starts))
    length = spelled.ends - spelled.starts
    word = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(word))
    known, counts, positions = [], [], []
    for k in range(1, ORDER + 1):
        at = place[(place + k <= spelled.ends[word]) & ((k > 1) | (place > spelled.starts[word]))]
        grams, chosen, which = np.unique(spelled.hashes.of(at, at + k), return_index=True, return_inverse=True)
        known.append(grams)
        counts.append(np.bincount(which, weights=uses[word[at]], minlength=len(grams)))
        positions.append(at[chosen])
    for k in range(1, ORDER):  # below the highest order, count the different letters that come before
        longer = positions[k]
        at, found = _find(known[k - 1], spelled.hashes.of(longer + 1, longer + k + 1))
        before = np.bincount(at[found], minlength=len(known[k - 1])).astype(float)
        opening = np.isin(positions[k - 1], spelled.starts)
        counts[k - 1] = np.where(opening | (before == 0), counts[k - 1], before)

    logs, rests = [], []
    for k in range(1, ORDER + 1):
        count, at = counts[k - 1], positions[k - 1]
        once, twice = (count == 1).sum(), (count == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        if k == 1:
            context, lower = np.zeros(len(at), dtype=np.int64), np.full(len(at), 1 / (len(at) + UNKNOWN_LETTERS))
            contexts = 1
        else:
            context, _ = _find(known[k - 2], spelled.hashes.of(at, at + k - 1))
            lower = np.exp(logs[k - 2][_find(known[k - 2], spelled.hashes.of(at + 1, at + k))[0]])
            contexts = len(known[k - 2])
        total = np.bincount(context, weights=count, minlength=contexts)
        kinds = np.bincount(context, minlength=contexts)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1e-300), 1.0)
        logs.append(np.log((count - discount) / total[context] + rest[context] * lower))
        rests.append(np.log(rest))
    unknown = rests[0] - np.log(len(known[0]) + UNKNOWN_LETTERS)
    return Model(known, logs, [*rests[1:], unknown])


def cross_entropies(models: list[Model], spelled: Spellings) -> tuple[np.ndarray, np.ndarray]:
    """Per text (rows) and model (columns) the nats per character, and each text's number of characters."""
    length = spelled.ends - spelled.starts
    word = np.repeat(np.arange(len(length)), length)
    ends = np.arange(1, len(word) + 1)
    inner = ends - 1 > spelled.starts[word]
    word, ends = word[inner], ends[inner]
    starts = np.maximum(ends - ORDER, spelled.starts[word])
    _, chosen, which = np.unique(spelled.hashes.of(starts, ends), return_index=True, return_inverse=True)
    sums = np.zeros((len(spelled.first) - 1, len(models)))
    cuts = np.concatenate([[0], np.cumsum(length - 1)])
    characters = np.concatenate([[0], np.cumsum((length - 1)[spelled.uses])])
    size = np.diff(characters[spelled.first])
    for i, model in enumerate(models):
        letter = model.score(spelled, starts[chosen], ends[chosen])[which]
        of_word = np.diff(np.concatenate([[0.0], np.cumsum(letter)])[cuts])
        sums[:, i] = np.diff(np.concatenate([[0.0], np.cumsum(of_word[spelled.uses])])[spelled.first])
    return -sums / np.maximum(size, 1)[:, None], size


def train_models(labelled: DataFrame) -> dict[str, Model]:
    """A model for each ``lang`` of ``labelled`` (``doc_id``, ``text``, ``lang``), from a bounded random sample.

    Rows without a text or language are left out. Languages are few and every
    sample is bounded, so the models fit in the driver and on each executor.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    totals = materialized(labelled.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_texts")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    draw = (draw * F.col("_texts") / F.lit(TRAINING_TEXTS)).alias("draw")
    chosen = with_summary(labelled, totals, F.col("lang") == F.col("_lang"), "inner")
    chosen = chosen.select("lang", "text", draw).filter("draw < 1.5")

    def learn(texts: pa.Table) -> pa.Table:
        lang = texts.column("lang")[0].as_py()
        draws = texts.column("draw").to_numpy()
        training = draws < 1 if (draws < 1).any() else draws >= 0
        model = fit(_spell_all(texts.column("text").filter(pa.array(training))))
        held = texts.column("text").filter(pa.array(~training if (~training).any() else training))
        entropy, size = cross_entropies([model], _spell_all(held))
        entropy, size = entropy[size > 0, 0], size[size > 0]
        mean = float(np.average(entropy, weights=size)) if len(size) else 0.0
        deviation = float(np.sqrt(np.mean((entropy - mean) ** 2 * size))) if len(size) else 0.0
        parts = [*model.grams, *model.logs, *model.rests, np.array([mean, deviation])]
        return pa.table({"lang": [lang] * len(parts), "part": range(len(parts)), "data": [p.tobytes() for p in parts]})

    rows = chosen.groupBy("lang").applyInArrow(learn, "lang string, part long, data binary").collect()
    models = {}
    for lang in sorted({row.lang for row in rows}):
        parts = [bytes(r.data) for r in sorted((r for r in rows if r.lang == lang), key=lambda r: r.part)]
        values = [np.frombuffer(p, dtype=np.float64) for p in parts[ORDER:]]
        grams = [np.frombuffer(p, dtype=np.uint64) for p in parts[:ORDER]]
        models[lang] = Model(grams, values[:ORDER], values[ORDER : 2 * ORDER], *values[-1])
    return models


def _spell_all(texts: pa.ChunkedArray) -> Spellings:
    """A sample's texts as one chunk."""
    encoded = [(t or "").encode() for t in texts.to_pylist()]
    return spell(b"".join(encoded), np.concatenate([[0], np.cumsum([len(t) for t in encoded])]).astype(np.int64))


def identify(docs: DataFrame, models: dict[str, Model], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``accepted``.

    Whole texts are scored. ``lang_pred`` is ``und``, with score 0 and not
    accepted, for null texts, texts without a letter, and if there are no
    models; equal cross-entropies go to the first language by name. ``keep``
    names the columns of ``docs`` to return, all if not given. Columns of
    ``docs`` named like the new ones are replaced.
    """
    added = ["lang_pred", "score", "cross_entropy", "accepted"]
    rest = docs.select(*[c for c in keep or docs.columns if c not in added])
    sent = docs.select(*rest.columns, *([] if "text" in rest.columns else ["text"]))
    at, width, names = sent.columns.index("text"), len(rest.columns), [*rest.columns, *added]
    langs = np.array([*models, "und"], dtype=object)
    shared = docs.sparkSession.sparkContext.broadcast(list(models.values()))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        mean, deviation = (np.array([getattr(m, name) for m in fitted]) for name in ("mean", "deviation"))
        for batch in batches:
            for start, end, data, offsets in chunks(batch.column(at)):
                entropy, size = cross_entropies(fitted, spell(data, offsets))
                known = (size > 0) & bool(fitted)
                best = np.full(len(size), len(fitted))
                score, least = np.zeros(len(size)), np.full(len(size), np.nan)
                accepted = np.zeros(len(size), dtype=bool)
                if known.any():
                    best[known] = chosen = entropy[known].argmin(axis=1)
                    least[known] = entropy[known, chosen]
                    score[known] = 1 / np.exp(DECISIVE_LETTERS * (least[known, None] - entropy[known])).sum(axis=1)
                    margin = TOLERANCE + SPREAD * deviation[chosen] / np.sqrt(size[known])
                    accepted[known] = least[known] <= mean[chosen] + margin
                made = [pa.array(langs[best], pa.string()), pa.array(score), pa.array(least, mask=~known), pa.array(accepted)]
                left = [column.slice(start, end - start) for column in batch.columns[:width]]
                yield pa.RecordBatch.from_arrays([*left, *made], names=names)

    schema = StructType(list(rest.schema.fields))
    for name, kind in zip(added, ["string", "double", "double", "boolean"], strict=True):
        schema = schema.add(name, kind)
    return sent.mapInArrow(predict, schema)
