"""Ranked search against scoring every pair."""

import math
import random
import re
from collections import Counter

import numpy as np

from routecast.llm import dual_tree_search
from routecast.llm.dual_tree_search import Ranking, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, doc_id long"


def split(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k=50):
    counted = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    chosen = {}
    for item_id, text in items:
        chosen.setdefault(item_id, set()).update(split(text))
    rows = []
    for item_id, wanted in chosen.items():
        found = []
        for doc_id, c in counted:
            mass = 100 - 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * mass))
                for t in wanted
            )
            if score > 0:
                found.append((-score, doc_id is not None, doc_id or 0, doc_id))
        rows += [(item_id, rank, row[3], -row[0]) for rank, row in enumerate(sorted(found)[:k], 1)]
    return sorted(rows, key=repr)


def ranked(spark, docs, items, **options):
    items = spark.createDataFrame([(*item, 0) for item in items], ITEMS)
    return sorted(map(tuple, ranked_documents(docs, items, **options).collect()), key=repr)


def test_same_ranks_as_scoring_every_pair(spark, make_docs, prose, monkeypatch):
    rng = random.Random(5)
    pairs = [(i, prose(rng.choice([3, 40, 200]))) for i in range(1200)]
    pairs += [(5000 + i, pairs[i][1]) for i in range(80)]  # copies tie
    pairs += [(3, pairs[3][1]), (None, "ba ke li"), (6000, None), (6001, ""), (6002, " ,;"), (6003, "Çok İyi ba-KE 7x ke")]
    items = [(i, prose(rng.randint(2, 30))) for i in range(40)]
    items += [(1, "ke li"), (40, None), (41, "çok 7X"), (None, "mo nu ba"), (42, "?!"), (43, "unheardof")]
    docs = make_docs(pairs).repartition(3)
    expected = brute_force(pairs, items)
    assert ranked(spark, docs, items) == expected
    assert ranked(spark, docs, items, items_at_once=9) == expected
    assert ranked(spark, docs, items, k=3) == brute_force(pairs, items, 3)


def test_nothing_to_search(spark, make_docs):
    assert ranked(spark, make_docs([]), [(1, "ba")]) == []
    assert ranked(spark, make_docs([(1, "ba")]), []) == []
    assert ranked(spark, make_docs([(1, None)]), [(1, "ba")]) == []


def test_long_text_is_read_in_parts(monkeypatch):
    text = ("Ab-cd 12é. " * 50).encode()
    whole = [t for part in dual_tree_search.terms(text) for t in part]
    monkeypatch.setattr(dual_tree_search, "SPLIT_BYTES", 7)
    parts = list(dual_tree_search.terms(text))
    assert len(parts) > 20 and [t for part in parts for t in part] == whole == ["ab".encode(), b"cd", "12é".encode()] * 50


def test_whole_batches_are_skipped(monkeypatch):
    """Documents that cannot enter a list of best ones are not compared with the item."""
    compared = []
    compare = Ranking._compare
    monkeypatch.setattr(Ranking, "_compare", lambda self, items, values, ids: (compared.append(len(ids)), compare(self, items, values, ids)))
    ranking = Ranking(np.array([[5.0, 0.0], [0.0, 7.0]]), k=2)
    ranking.add(np.full((64, 2), 9.0), np.arange(64))
    before = sum(compared)
    ranking.add(np.full((640, 2), 3.0), np.arange(100, 740))
    assert sum(compared) == before
    assert [ids.tolist() for ids in ranking.ids] == [[0, 1], [0, 1]]
