"""Token counts against a direct greedy longest match."""

import re

from voltcensus.llm.token_counts import build_automaton, count_tokens


def greedy(text, pieces, longest):
    count = 0
    for unit in re.findall(r"[\x20\x09-\x0D]?[^\x20\x09-\x0D]*", " " + text if text else ""):
        data = unit.encode()
        while data:
            size = next(n for n in range(min(longest, len(data)), 0, -1) if data[:n] in pieces)
            data, count = data[size:], count + 1
    return count


def test_counts(spark, vocabulary, odd_texts):
    pieces = {p for p in vocabulary.pieces if p and b" " not in p[1:]}
    texts = [*odd_texts, "unbelievable internationalization of thanedbleness", "thththt ttthhh", "Straßenbahnhaltestelle", "  two", "   ", "\n\n x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as n_tokens")
    found = count_tokens(docs, vocabulary)
    assert found.columns == ["doc_id", "n_tokens"]
    counts = {r.doc_id: r.n_tokens for r in found.collect()}
    longest = max(map(len, pieces))
    for doc_id, text in enumerate(texts):
        assert counts[doc_id] == greedy(text or "", pieces, longest), text
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_small_vocabulary(vocabulary):
    import numpy as np

    from voltcensus.llm.subwords import Vocabulary

    pieces = [bytes([b]) for b in range(256)] + [b"ab", b"abcd", b"bcde", b"cd", b"abcdex"]
    automaton = build_automaton(Vocabulary(pieces, np.zeros(len(pieces)), np.arange(256)))
    for word in [b"abcdey", b"abcdex", b"abcdexabc", b"bcdbcde", b"aabbccdd", b"a"]:
        data = np.frombuffer(word, dtype=np.uint8)
        assert automaton.count(data, np.array([0]), np.array([len(word)]))[0] == greedy_bytes(word, set(pieces))


def greedy_bytes(data, pieces):
    count = 0
    while data:
        data, count = data[next(n for n in range(len(data), 0, -1) if data[:n] in pieces) :], count + 1
    return count
