"""Moving a sharded corpus to new shard capacities with the fewest bytes moved.

Only shard sizes reach the driver: a minimum-cost flow from the old shards to
the new capacities says how many bytes go from where to where. The documents
then find their own new shard from their byte position in the old one, and the
shards that gain or lose documents are written anew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.sources.storage import lineage_cut

#: Documents above this part of a shard are placed one by one; a corpus holds at most ``shards * FINE`` of them.
FINE = 64
#: The list of blocks is sent to every task, so their number has a limit; blocks of a larger corpus are larger.
MAX_BLOCKS = 50_000
PLACE = ("old_shard", "shard", "slot")


def cheapest_transfers(
    sizes: Mapping[int, int], capacities: Sequence[int], cost=lambda old, new: int(old != new)
) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard at the least total cost.

    ``cost`` is the price of one byte; by default a byte that stays is free and
    any move costs the same. Solved by sending flow along the cheapest path of
    the residual network until every byte has a place; the capacities have to
    hold all bytes.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError("the new shards are too small for the data")
    left = dict(sizes)
    room = dict(enumerate(capacities))
    flow = {(old, new): 0 for old in sizes for new in room}
    while any(left.values()):
        # Bellman-Ford from all old shards that still hold bytes.
        price = {("old", o): 0 for o, b in left.items() if b}
        came: dict = {}
        changed = True
        while changed:
            changed = False
            for (old, new), sent in flow.items():
                for tail, head, step in (
                    (("old", old), ("new", new), cost(old, new)),
                    (("new", new), ("old", old), -cost(old, new) if sent else None),
                ):
                    if step is not None and tail in price and price[tail] + step < price.get(head, float("inf")):
                        price[head], came[head] = price[tail] + step, tail
                        changed = True
        end = min((("new", n) for n, r in room.items() if r and ("new", n) in price), key=lambda x: (price[x], x[1]))
        path, at = [], end
        while at in came:
            path.append((came[at], at))
            at = came[at]
        amount = min(left[at[1]], room[end[1]], *(flow[h[1], t[1]] for t, h in path if t[0] == "new"))
        for tail, head in path:
            if tail[0] == "old":
                flow[tail[1], head[1]] += amount
            else:
                flow[head[1], tail[1]] -= amount
        left[at[1]] -= amount
        room[end[1]] -= amount
    return {pair: sent for pair, sent in flow.items() if sent}


def place_large(large: Sequence[tuple[int, int]], capacity: int, shards: int) -> tuple[list[int], list[int]]:
    """New shards of (old shard, size) pairs in falling order of size, and the bytes each shard then holds.

    A document stays where it is while there is room, else it goes where least is held.
    """
    held, places = [0] * shards, []
    for old, size in large:
        stays = old < shards and held[old] + size <= capacity
        place = old if stays else min(range(shards), key=held.__getitem__)
        held[place] += size
        places.append(place)
    return places, held


def even_room(held: Sequence[int], total: int) -> list[int]:
    """Bytes to add to each shard so that ``total`` more bytes level all of them as far as possible."""
    order = sorted(range(len(held)), key=held.__getitem__)
    room, level, used = [0] * len(held), 0, 0
    for n in range(1, len(order) + 1):
        used += held[order[n - 1]]
        level = (total + used) // n
        if n == len(order) or level <= held[order[n]]:
            spare = total + used - level * n
            for i, shard in enumerate(order[:n]):
                room[shard] = level - held[shard] + (i < spare)
            break
    return room


def _numbered(rows: DataFrame, large_bytes: int, large: DataFrame, parts: int, starts: DataFrame | None, flows: DataFrame | None) -> DataFrame:
    """Give every row its ``block``, and with ``starts`` and ``flows`` its new ``shard`` and its ``place`` within both.

    Rows that agree in id, checksum and size are interchangeable, so the result
    is the same whenever it is computed.
    """
    order = ["doc", "text_crc32", "size"]
    blocks = rows.where(F.col("size") <= large_bytes).withColumn(
        "block", F.pmod(F.xxhash64("doc", "text_crc32"), F.lit(parts)).cast("int")
    )
    if starts is None:
        return blocks
    inside = Window.partitionBy("old_shard", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    moved = (
        blocks.withColumn("offset", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(F.broadcast(starts), ["old_shard", "block"])
        .withColumn("middle", F.col("block_start") + F.col("offset") + F.expr("size div 2"))
        .join(F.broadcast(flows), "old_shard")
        .where("middle >= low and middle < high")
        .drop("low", "high", "middle", "offset", "block_start")
    )
    by_size = Window.partitionBy("old_shard").orderBy(F.desc("size"), "doc", "text_crc32")
    single = (
        rows.where(F.col("size") > large_bytes)
        .withColumn("block", F.lit(-1))
        .withColumn("rank", F.row_number().over(by_size))
        .join(F.broadcast(large), ["old_shard", "rank"])
        .drop("rank")
    )
    # Numbered before the union, where both sides still lie by old shard: texts are not shuffled again.
    place = F.row_number().over(Window.partitionBy("old_shard", "block", "shard").orderBy(*order)) - 1
    return moved.withColumn("place", place).unionByName(single.withColumn("place", place))


def reshard(
    docs: DataFrame,
    old_shard: Column,
    shards: int,
    target: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4_000_000,
) -> DataFrame:
    """Deal ``docs`` out anew to ``shards`` shards of equal size and write those that change under ``target``.

    Returns the documents with ``old_shard``, ``shard`` and ``slot`` (a gapless
    number within the shard, from 0), read from the new files where there are
    any; a shard that keeps all its documents and gets none has no new file.
    Each written shard is a folder ``shard=N`` of Parquet files; ``target`` has
    to be new. Columns named like the three are taken for an earlier layout and
    replaced.

    A document's size is the UTF-8 bytes of its text plus 1, ``old_shard`` a
    column with the number of its present shard (null counts as shard 0).
    Documents of more than a :data:`FINE` th of a shard are placed first, where
    they are if there is room; all other bytes move by a minimum-cost flow into
    the room that is left. Sizes then differ by about one small document. Null
    texts have size 1, equal rows are placed one by one, and an empty table
    gives an empty result.

    Byte positions are summed up in two steps, inside blocks of about
    ``block_bytes`` and over the list of blocks, so an old shard of any size is
    spread over many tasks. Texts are shuffled once.
    """
    spark = docs.sparkSession
    docs = docs.drop(*PLACE)
    rows = docs.select(
        F.col(id_col).alias("doc"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        F.coalesce(old_shard.cast("int"), F.lit(0)).alias("old_shard"),
        F.struct("*").alias("row"),
    )
    sizes_only = lineage_cut(rows.drop("row"))
    total = sizes_only.agg(F.sum("size")).first()[0] or 0
    large_bytes = total // (shards * FINE)
    largest = (
        sizes_only.where(F.col("size") > large_bytes)
        .orderBy(F.desc("size"), "old_shard", "doc", "text_crc32")
        .select("old_shard", "size")
        .collect()
    )
    places, held = place_large([tuple(r) for r in largest], -(-total // shards), shards)
    ranks: dict[int, int] = {}
    large = []
    for (old, _), new in zip(largest, places):
        ranks[old] = ranks.get(old, 0) + 1
        large.append((old, ranks[old], new))
    large = spark.createDataFrame(large, "old_shard int, rank int, shard int")

    small = sizes_only.where(F.col("size") <= large_bytes)
    left = {r["old_shard"]: r["size"] for r in small.groupBy("old_shard").agg(F.sum("size").alias("size")).collect()}
    edges, at = [], dict.fromkeys(left, 0)
    transfers = cheapest_transfers(left, even_room(held, sum(left.values())))
    for (old, new), sent in sorted(transfers.items(), key=lambda x: (x[0][0], x[0][0] != x[0][1], x[0][1])):
        edges.append((old, at[old], at[old] + sent, new))
        at[old] += sent
    flows = spark.createDataFrame(edges, "old_shard int, low long, high long, shard int")

    parts = min(-(-max(left.values(), default=0) // block_bytes), MAX_BLOCKS // max(len(left), 1)) or 1
    blocks = _numbered(sizes_only, large_bytes, large, parts, None, None)
    before = Window.partitionBy("old_shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = lineage_cut(
        blocks.groupBy("old_shard", "block")
        .agg(F.sum("size").alias("bytes"))
        .select("old_shard", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("block_start"))
    )
    counts = _numbered(sizes_only, large_bytes, large, parts, starts, flows).groupBy("shard", "old_shard", "block").agg(
        F.count(F.lit(1)).alias("rows")
    )
    earlier = Window.partitionBy("shard").orderBy("old_shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    first = lineage_cut(
        counts.select("shard", "old_shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    )
    changed = [
        r[0] for r in first.where("old_shard <> shard").select(F.explode(F.array("old_shard", "shard"))).distinct().collect()
    ]
    placed = _numbered(rows, large_bytes, large, parts, starts, flows).join(
        F.broadcast(first), ["shard", "old_shard", "block"]
    )
    placed = placed.select("row.*", "old_shard", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot"))
    # A shard changes together with those it trades with, so the old number tells as well and is known before the shuffle.
    written = placed.where(F.col("old_shard").isin(changed))
    written.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(target)
    result = spark.read.schema(placed.schema).parquet(target).select(placed.columns)
    if sizes_only.where(~F.col("old_shard").isin(changed)).isEmpty():
        return result
    return result.unionByName(placed.where(~F.col("old_shard").isin(changed)))


def file_shard(shards: int) -> Column:
    """The present shard of a row by the number in the name of the file that holds it, dealt to ``shards`` shards.

    Rows of a file without a number, or of no file, are in shard 0.
    """
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    number = F.regexp_extract(name, r"(\d{1,9})", 1)
    return F.when(number == "", F.lit(0)).otherwise(F.try_to_number(number, F.lit("999999999")) % shards).cast("int")
