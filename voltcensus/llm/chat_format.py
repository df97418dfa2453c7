"""Chat conversations as single training texts with a loss mask, and back.

A turn is written between control strings that say who speaks:

    [INST] text [/INST]          a user
    <s> text </s>                an assistant; the text counts for the loss
    [TURN] role\\ntext [/TURN]    anyone else

Control strings inside a text get a backslash after their bracket, and one more
if they have some already, so every conversation can be read back exactly.
Texts are assembled for many conversations at once: the lengths of all segments
give their places, and their bytes are scattered into one buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcensus.llm.row_groups import whole_groups

PART_TURNS = 256
"""A conversation is written in parts of this many turn numbers, so none has to fit in one row."""
CONTROL = r"(/?INST\]|/?TURN\]|/?s>)"
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>")}
TURN = re.compile(r"(\[INST\]|<s>|\[TURN\]) (.*?) (?:\[/INST\]|</s>|\[/TURN\])", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([\[<])(\\*)" + CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(r"([\[<])\\(\\*)" + CONTROL, r"\1\2\3", text)


def _headers(roles: pa.Array) -> pa.Array:
    """Opening strings; other roles are written out, with line breaks and backslashes as \\n and \\\\."""
    plain = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    other = pc.binary_join_element_wise("[TURN] ", escape(plain), "\n", "")
    user, assistant = (pc.equal(roles, role) for role in MARKS)
    return pc.if_else(user, MARKS["user"][0], pc.if_else(assistant, MARKS["assistant"][0], other))


def _footers(roles: pa.Array) -> pa.Array:
    user, assistant = (pc.equal(roles, role) for role in MARKS)
    return pc.if_else(user, MARKS["user"][1], pc.if_else(assistant, MARKS["assistant"][1], " [/TURN]"))


def assemble(segments: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The segments of each row one after another in one buffer, and where every segment begins, with the end last."""
    parts = [s.cast(pa.large_string()) for s in segments]
    offsets = [np.frombuffer(p.buffers()[1], dtype=np.int64)[p.offset : p.offset + len(p) + 1] for p in parts]
    lengths = np.stack([np.diff(o) for o in offsets], axis=1)
    begins = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(begins[-1], dtype=np.uint8)
    for i, (part, own) in enumerate(zip(parts, offsets, strict=True)):
        size = lengths[:, i]
        if size.any():
            places = np.repeat(begins[i : -1 : len(parts)] - own[:-1] + own[0], size) + np.arange(own[-1] - own[0])
            out[places] = np.frombuffer(part.buffers()[2], dtype=np.uint8)[own[0] : own[-1]]
    return out, begins


def format_chats(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``part``, ``n_turns``, ``text``, ``loss_starts``, ``loss_ends``) of all conversations.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``. Rows go by turn, null
    last, and equal turns by role and text; all rows are kept. Parts of a
    conversation follow one another without anything between them. Null texts
    and roles count as empty. The loss ranges are places in ``text``, in
    characters, of what assistants say. Rows without a conv_id form one conversation.
    """
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(2**62)).cast("long").alias("part")
    rows = turns.select(
        F.col("conv_id").isNull().cast("long").alias("absent"),
        F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("conv_id"),
        part,
        "turn",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    )
    keys = ["absent", "conv_id", "part"]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, len(keys)):
            roles, texts = (table.column(c).combine_chunks() for c in ("role", "text"))
            data, begins = assemble([_headers(roles), escape(texts), _footers(roles)])
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[begins]
            spoken = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
            origin = np.repeat(characters[::3][bounds[:-1]], np.diff(bounds))
            counts = np.concatenate([[0], np.cumsum(spoken)])[bounds]
            starts, ends = ((characters[i::3][: len(roles)] - origin)[spoken] for i in (1, 2))
            first = table.take(pa.array(bounds[:-1]))
            offsets = pa.py_buffer(begins[::3][bounds].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    pc.if_else(pc.equal(first.column("absent"), 1), None, first.column("conv_id")).combine_chunks(),
                    first.column("part").combine_chunks(),
                    pa.array(np.diff(bounds)),
                    pa.Array.from_buffers(pa.string(), len(first), [None, offsets, pa.py_buffer(data)]),
                    *(pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), pa.array(x)) for x in (starts, ends)),
                ],
                names=["conv_id", "part", "n_turns", "text", "loss_starts", "loss_ends"],
            )

    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, F.col("turn").asc_nulls_last(), "role", "text")
    schema = "conv_id long, part long, n_turns long, text string, loss_starts array<long>, loss_ends array<long>"
    return ordered.mapInArrow(write, schema)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    speakers = {opening.strip(): role for role, (opening, _) in MARKS.items()}
    turns = []
    for mark, body in TURN.findall(text):
        role = speakers.get(mark)
        if role is None:
            role, _, body = body.partition("\n")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(body)))
    return turns


def digest_chats(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, one row each.

    ``turns_sha256`` is over role, line break, text and line break of each turn;
    ``loss_sha256`` and ``loss_chars`` are over the texts in the loss ranges,
    with nothing between them. Hashes go from part to part, so memory holds one
    part at a time however long a conversation is.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = None, None
        done: list[tuple] = []
        for batch in batches:
            for row in batch.to_pylist():
                if own is None or own[0] != row["conv_id"]:
                    if own is not None:
                        done.append((own[0], sums[0], own[1].hexdigest(), sums[1], own[2].hexdigest(), sums[2]))
                    own, sums = (row["conv_id"], hashlib.sha256(), hashlib.sha256()), [0, 0, 0]
                turns = read_turns(row["text"])
                spoken = [unescape(row["text"][a:b]) for a, b in zip(row["loss_starts"], row["loss_ends"], strict=True)]
                own[1].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                own[2].update("".join(spoken).encode())
                sums = [a + b for a, b in zip(sums, (len(turns), sum(map(len, spoken)), len(row["text"])), strict=True)]
            yield _digests(done)
            done = []
        if own is not None:
            yield _digests([(own[0], sums[0], own[1].hexdigest(), sums[1], own[2].hexdigest(), sums[2])])

    ordered = formatted.drop("n_turns").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(read, DIGESTS)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    fields = [f.split() for f in DIGESTS.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string()}
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields, strict=True)], names=[f[0] for f in fields]
    )
