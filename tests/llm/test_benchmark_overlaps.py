"""Benchmark passages are found in documents, also with words replaced, inserted or dropped."""

import random

import pytest

from routecast.llm.benchmark_overlap import MASKS, SeedIndex, benchmark_overlaps, overlaps, without_benchmark

ITEMS = "item_id long, text string, coverage string"


def test_changed_passages_are_found_and_others_are_not(spark, make_docs, prose):
    passage, other, short = prose(30), prose(25), prose(9)
    words = passage.split()
    replaced = [w if i % 7 else "changed" for i, w in enumerate(words)]
    shifted = [*words[:12], "new", *words[12:20], *words[21:]]
    docs = make_docs([
        (1, f"{prose(40)} {passage} {prose(10)}"),
        (2, f"{prose(15)} {' '.join(replaced)}"),
        (3, " ".join(shifted).upper().replace(" ", ", ")),
        (4, f"{prose(5)}\n{short}."),
        (5, prose(400)),
        (6, None),
        (7, ""),
        (8, " ".join(words[:8])),
        (1, f"{prose(3)} {other}"),
    ])
    items = spark.createDataFrame([(7, passage, "a"), (8, other, "b"), (9, short, "c"), (10, None, None), (None, "x", "")], ITEMS)
    for block_bytes in (16_000_000, 100):
        got = benchmark_overlaps(docs, items, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 7), (1, 8), (2, 7), (3, 7), (4, 9)]
    exact = next(r for r in got if (r.doc_id, r.item_id) == (1, 7))
    assert (exact.first_word, exact.matched_words, exact.item_words, exact.coverage) == (40, 30, 30, 1.0)
    assert sorted(r.doc_id for r in without_benchmark(docs, items).collect()) == [5, 6, 7, 8]


def test_empty_tables(spark, make_docs, prose):
    docs, items = make_docs([(1, prose(20))]), spark.createDataFrame([], ITEMS)
    assert benchmark_overlaps(docs, items).count() == 0
    assert without_benchmark(docs, items).count() == 1
    assert benchmark_overlaps(make_docs([]), items).count() == 0


@pytest.mark.parametrize("size, replaced", [(10, 1), (10, 2), (11, 2), (15, 3), (15, 7), (20, 4), (39, 12), (59, 18), (59, 29)])
def test_words_replaced_at_random_never_hide_a_passage(prose, size, replaced):
    rng = random.Random(size)
    for _ in range(60):
        passage = prose(size).split()
        index = SeedIndex([(5, " ".join(passage))], MASKS, 8)
        for at in rng.sample(range(size), replaced):
            passage[at] = "changed"
        first = 30 + next(i for i, w in enumerate(passage) if w != "changed")
        (found,) = overlaps(f"{'before ' * 30}{' '.join(passage)} after", index, 8, 0.5)
        assert found == (5, first, size - replaced, size, (size - replaced) / size)


def test_a_dropped_and_an_inserted_word_in_short_passages(prose):
    words = prose(12).split()
    index = SeedIndex([(5, " ".join(words))], MASKS, 8)
    for changed, agreeing in ((words[:6] + words[7:], 11), (words[:6] + ["new"] + words[6:], 12)):
        (found,) = overlaps(" ".join(["before", *changed, "after"]), index, 8, 0.5)
        assert found[:3] == (5, 1, agreeing)


def test_short_items_are_found_as_exact_copies(spark, make_docs):
    items = spark.createDataFrame([(1, "Who wrote Faust?", ""), (2, "日本の首都はどこですか", ""), (3, "水是什么", ""), (4, "?!", "")], ITEMS)
    docs = make_docs([
        (1, "They asked: who wrote Faust"), (2, "Who wrote the Faust play"), (3, "質問:日本の首都はどこですか。東京です"),
        (4, "请问水是什么?"), (5, "水是液体"), (6, "日本の古い首都"),
    ])
    got = benchmark_overlaps(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.coverage) for r in got) == [(1, 1, 2, 1.0), (3, 2, 2, 1.0), (4, 3, 2, 1.0)]


def test_clean_text_under_the_id_of_a_leaked_one_stays(spark, make_docs, prose):
    passage, clean = prose(30), prose(40)
    docs = make_docs([(1, f"{prose(9)} {passage}"), (1, clean), (None, passage), (2, None)])
    kept = without_benchmark(docs, spark.createDataFrame([(7, passage, "x")], ITEMS))
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == sorted([(1, clean), (0, passage), (2, "")])


def test_a_large_benchmark_of_common_words_hides_and_adds_nothing():
    rng = random.Random(3)
    common = [f"w{i}" for i in range(40)]
    text = [rng.choice(common) for _ in range(300)]
    items = [(i, " ".join(rng.choice(common) for _ in range(30))) for i in range(500)]
    moved = [*text[100:112], "new", *text[112:118], *text[119:130]]
    items += [(1000, " ".join(text[50:80])), (1001, " ".join(moved)), (1002, " ".join(text[290:]))]
    found = {item: matched for item, _, matched, _, _ in overlaps(" ".join(text), SeedIndex(items, MASKS, 8), 8, 0.8)}
    assert found == {1000: 30, 1001: 29, 1002: 10}
