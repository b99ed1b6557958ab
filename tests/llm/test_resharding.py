"""Shards of equal size, the fewest bytes moved, and no document lost on the way."""

import itertools
import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from routecast.llm.resharding import cheapest_transfers, even_room, reshard


def test_transfers_are_the_cheapest_of_all():
    sizes, capacities = {0: 3, 1: 2, 4: 1}, [1, 2, 3]
    prices = {(o, n): (o * 5 + n * 3) % 7 for o in sizes for n in range(3)}
    flow = cheapest_transfers(sizes, capacities, lambda o, n: prices[o, n])
    units = [o for o, b in sizes.items() for _ in range(b)]
    places = [n for n, c in enumerate(capacities) for _ in range(c)]
    best = min(sum(prices[o, n] for o, n in zip(units, order)) for order in set(itertools.permutations(places)))
    assert sum(prices[pair] * sent for pair, sent in flow.items()) == best


def test_bytes_that_fit_stay():
    flow = cheapest_transfers({0: 10, 1: 4, 2: 4}, [6, 6, 6])
    assert sum(sent for (old, new), sent in flow.items() if old != new) == 4
    with pytest.raises(ValueError):
        cheapest_transfers({0: 10}, [4, 4])


def test_room_levels_shards():
    assert even_room([5, 0, 2], 8) == [0, 5, 3]
    assert even_room([9, 0, 0], 3) == [0, 2, 1]


@pytest.mark.parametrize("shards", [4, 7])
def test_every_document_gets_one_place(spark, make_docs, prose, tmp_path, shards):
    pairs = [(i, prose(3 + i % 40)) for i in range(600)]
    pairs += [(700, prose(1500)), (701, None), (702, ""), (None, "no id"), (None, "no id"), (5, pairs[5][1])]
    docs = make_docs(pairs).withColumn("slot", F.lit(-1))
    target = os.path.join(tmp_path, "new")
    old = F.when(F.col("doc_id") < 400, F.lit(0)).when(F.col("doc_id") < 600, F.lit(1))
    got = reshard(docs, old, shards, target, block_bytes=5000).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(pairs)
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / shards
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_that_do_not_change_are_not_written(spark, make_docs, tmp_path):
    docs = make_docs([(i, "same size") for i in range(300)])
    target = os.path.join(tmp_path, "new")
    old = (F.col("doc_id") % 3).cast("int")
    got = reshard(docs, old, 3, target).collect()
    assert all(r.shard == r.doc_id % 3 for r in got) and len(got) == 300
    assert not any(name.startswith("shard=") for name in os.listdir(target))


def test_empty_table(spark, make_docs, tmp_path):
    assert reshard(make_docs([]), F.lit(0), 4, os.path.join(tmp_path, "new")).count() == 0


def test_checksums_are_unsigned(spark, make_docs):
    text = "ünsigned"
    got = make_docs([(1, text)]).select(F.crc32(F.col("text").cast("binary"))).first()[0]
    assert got == zlib.crc32(text.encode())
