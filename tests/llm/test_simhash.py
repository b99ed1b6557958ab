"""Fingerprints and groups of near-duplicates equal a plain computation."""

import random
import re

import numpy as np
import pytest
import xxhash

from routecast.llm.components import connected_components
from routecast.llm.simhash_groups import grow_tree, one_per_group, search_tree, simhash, simhash_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(pairs, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("text", ["", " \n", "One", "One two", "ÀB Cé d\x0be f", "a b c a b c a b c", "x " * 70_000])
def test_fingerprint(text):
    assert simhash(text, 3) & (1 << 64) - 1 == plain_fingerprint(text)


def test_tree_finds_what_comparing_all_finds():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    prints[1500:] = prints[:1500] ^ (np.uint64(1) << rng.integers(0, 63, 1500, dtype=np.uint64))
    tree = grow_tree(prints, np.arange(len(prints)))
    for i in range(0, 3000, 50):
        assert sorted(search_tree(tree, prints, prints[i], 3)) == np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3).tolist()


@pytest.mark.parametrize("shard_rows", [20_000, 8])
def test_groups_match_brute_force(make_docs, prose, shard_rows):
    rng, pairs = random.Random(2), []
    for i in range(60):
        base = prose(rng.choice([20, 200, 600])).split()
        for copy in range(rng.choice([1, 1, 2, 6])):
            words = list(base)
            if copy > 1:
                words[rng.randrange(len(words))] = "changed"
            pairs.append((len(pairs) * 3, " ".join(words)))
    pairs += [(5000, None), (5001, ""), (5002, "\t")]
    got = {r.doc_id: r for r in simhash_groups(make_docs(pairs), shard_rows=shard_rows).collect()}
    prints = {i: plain_fingerprint(t) for i, t in pairs}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in got.items()} == smallest_reachable(links, prints)
    assert all(r.fingerprint & (1 << 64) - 1 == prints[i] for i, r in got.items())


def test_one_document_of_each_group_stays(make_docs, prose):
    text = prose(50)
    docs = make_docs([(4, text), (2, text), (2, text), (9, prose(50)), (None, text), (7, None), (8, "")])
    assert sorted((r.doc_id or 0) for r in one_per_group(docs).collect()) == [0, 2, 7, 9]
    assert one_per_group(make_docs([])).count() == 0


def test_different_texts_under_one_id_each_keep_their_group(make_docs, prose):
    near, other, third = prose(300), prose(300), prose(300)
    docs = make_docs([(2, near), (2, other), (2, near + " end"), (5, near), (5, third), (1, third), (7, other)])
    got = sorted((r.doc_id, r.text.removesuffix(" end")) for r in one_per_group(docs).collect())
    assert got == sorted([(2, near), (2, other), (1, third)])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4), (201, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in (7, *range(200, 260))}, 3: 3}
