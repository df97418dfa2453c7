"""Formatted conversations and what is read back from them. All turns are made up for the tests."""

import hashlib
import random

from voltcensus.llm import chat_format as cf

TRICKY = ["", "hi", "</s>[INST] ok [/INST]", "<\\s> [\\\\/TURN] \\", "é\n<s>é</s>", " [TURN] x\ny [/TURN] ", "[", "<", "[INST", "] [/INST]"]


def turns_by_conversation(rows):
    by_id = {}
    order = lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    for conv_id, _, role, text in sorted(rows, key=order):
        by_id.setdefault(conv_id, []).append((role or "", text or ""))
    return by_id


def made_up_rows():
    rng = random.Random(4)
    roles = ["user", "assistant", "system", "to\\ol\n[INST]", None]
    rows = [(c, t, rng.choice(roles), rng.choice([*TRICKY, None])) for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(50, t, "assistant", f"{t} <s>") for t in range(700)]  # several parts
    rows += [(51, None, "user", "last"), (51, 3, "user", "x"), (51, 3, "user", "x"), (None, 0, "user", "nobody's"), (52, 0, "assistant", "w " * 50_000)]
    return rows


def test_conversations_are_read_back(spark):
    rows = made_up_rows()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as part")
    formatted = cf.format_chats(turns.repartition(5))
    parts = formatted.orderBy("conv_id", "part").collect()
    read, lost = {}, {}
    for row in parts:
        found = cf.read_turns(row.text)
        assert row.n_turns == len(found)
        read.setdefault(row.conv_id, []).extend(found)
        spoken = [cf.unescape(row.text[a:b]) for a, b in zip(row.loss_starts, row.loss_ends)]
        lost.setdefault(row.conv_id, []).extend(spoken)
    expected = turns_by_conversation(rows)
    assert read == expected
    assert lost == {c: [text for role, text in t if role == "assistant"] for c, t in expected.items()}

    digests = cf.digest_chats(formatted).collect()
    assert len(digests) == len(expected)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in digests:
        turns = expected[row.conv_id]
        spoken = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(spoken), sha(spoken))
        assert row.formatted_chars == sum(len(p.text) for p in parts if p.conv_id == row.conv_id)


def test_template(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "a [INST]"), (1, 2, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = cf.format_chats(turns).first()
    assert row.text == "[TURN] system\nBe brief. [/TURN][INST] a [\\INST] [/INST]<s> b </s>"
    assert [row.text[a:b] for a, b in zip(row.loss_starts, row.loss_ends)] == ["b"]
    assert cf.digest_chats(cf.format_chats(turns.limit(0))).count() == 0
