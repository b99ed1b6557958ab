"""Removal of repeated strings against a list of all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from routecast.llm import suffix_repeats
from routecast.llm.suffix_repeats import BlindTrie, equal_suffixes, without_repeats


def brute_force(texts, length=200):
    """(bytes, spans, kept) of every text, from a count of all its strings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    results = []
    for d in data:
        gone = np.zeros(len(d) + 2, dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        spans = list(zip(edges[::2], edges[1::2]))
        results.append((len(d), spans, bytes(b for b, g in zip(d, gone[1:]) if not g)))
    return results


def found(docs, **options):
    rows = without_repeats(docs, **options).collect()
    return sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in rows)


def expected(pairs, length=200):
    return sorted((i, *result) for (i, _), result in zip(pairs, brute_force([t for _, t in pairs], length)))


@pytest.fixture
def shared(prose):
    """Made-up texts that share passages of all lengths around 200 bytes, whole texts and endless repetition."""
    rng = random.Random(8)
    passages = [prose(60) for _ in range(6)]
    texts = [prose(rng.randint(5, 300)) for _ in range(40)]
    for i in range(120):
        passage = rng.choice(passages)
        start = rng.randint(0, 100)
        part = passage[start : start + rng.choice([150, 199, 200, 201, 230, 400])]
        texts.append(f"{prose(rng.randint(0, 40))}{part}{prose(rng.randint(0, 40))}")
    texts += [texts[3], texts[3], "x" * 700, "ab" * 300, "ab" * 99, "ü" * 150 + prose(9), "short", "short", "", "", None, None]
    texts += [passages[0] + "!" + passages[0], prose(90) + "é" + passages[1][:200], prose(2000) + passages[2]]
    return list(enumerate(texts))


def test_every_repeated_byte_goes_and_no_other(make_docs, shared):
    assert found(make_docs(shared).repartition(3)) == expected(shared)


def test_frequent_passages_are_compared_across_tasks(make_docs, shared, monkeypatch):
    """With room for three places of an anchor in a task, most passages are dealt over many."""
    monkeypatch.setattr(suffix_repeats, "BLOCK_PLACES", 3)
    assert found(make_docs(shared)) == expected(shared)


def test_other_lengths(make_docs, shared):
    assert found(make_docs(shared), length=80) == expected(shared, 80)


def test_tables_without_repeats(make_docs, prose):
    assert found(make_docs([])) == []
    assert found(make_docs([(1, None)])) == [(1, 0, [], b"")]
    text = prose(100)
    assert found(make_docs([(1, text)])) == [(1, len(text), [], text.encode())]


def test_anchors_cover_every_string_once_in_pieces_too(prose, monkeypatch):
    text = prose(900).encode()
    monkeypatch.setattr(suffix_repeats, "PIECE", 1000)
    rows = np.concatenate(list(suffix_repeats.anchors(text, 200, suffix_repeats._powers(1200))), axis=1)
    assert np.concatenate([np.arange(a, b + 1) for a, b in rows[1:].T]).tolist() == list(range(len(text) - 199))


def test_suffixes_come_sorted_out_of_the_trie():
    text = bytes(random.Random(2).choices(b"ab", k=300)) + b"abab" * 20
    trie = BlindTrie(text, 12)
    starts = list(range(len(text) - 11))
    for start in random.Random(3).sample(starts, len(starts)):
        trie.add(start)
    leaves = list(trie.leaves())
    assert [text[leaf[0] :][:12] for leaf in leaves] == sorted({text[s : s + 12] for s in starts})
    pairs = equal_suffixes(text, np.array(starts), np.zeros(len(starts), int), 12)
    assert sorted(map(sorted, pairs)) == sorted(sorted(leaf) for leaf in leaves if len(leaf) > 1)
