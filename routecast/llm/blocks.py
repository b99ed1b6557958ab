"""Comparing the rows of a key with each other without giving any key to one task.

Candidate searches end in keys (a filter, a part of a fingerprint) whose rows
have to be compared. :func:`deal_blocks` splits the rows of a frequent key into
blocks of bounded size and deals out the *pairs of blocks*, so every pair of
rows of the key still meets exactly once while no task holds more than two
blocks. :func:`key_runs` walks through the dealt rows inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_A, PART_B, BLOCK = "block_a", "block_b", "block"


def deal_blocks(rows: DataFrame, keys: Sequence[str], member: str, block_rows: int) -> DataFrame:
    """Rows of every key with at least two rows, partitioned and sorted by key and pair of blocks.

    ``member`` tells the rows of a key apart; its hash chooses a row's
    ``block``. A key of up to ``block_rows`` rows has one block and each row
    appears once. A larger one has ``n`` blocks and each row appears ``n``
    times, once with every block: in the task of (``block_a``, ``block_b``)
    only pairs across the two are compared, and pairs within a block where
    both are equal.
    """
    sizes = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("key_rows"))
        .where("key_rows > 1")
        .select(*keys, F.ceil(F.col("key_rows") / F.lit(block_rows)).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("blocks")).cast("int")
    dealt = (
        rows.join(sizes, list(keys))
        .withColumn(BLOCK, own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn(PART_A, F.least(BLOCK, "other"))
        .withColumn(PART_B, F.greatest(BLOCK, "other"))
        .drop("other", "blocks")
    )
    order = [*keys, PART_A, PART_B]
    return dealt.repartition(*order).sortWithinPartitions(*order)


def key_runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Cut a stream of key-sorted batches into tables of whole keys.

    Yields (table, starts, ends), where ``starts[i]:ends[i]`` are the rows of
    one key; keys of a single row are left out. A key that reaches over the end
    of a batch is carried over into the next table.
    """
    order = [*keys, PART_A, PART_B]
    carried: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool):
        changed = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
        for name in order:
            column = table.column(name).to_numpy()
            changed |= column[1:] != column[:-1]
        bounds = np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])
        keep = len(bounds) - 1 if last else len(bounds) - 2
        starts, ends = bounds[:keep], bounds[1 : keep + 1]
        several = ends - starts > 1
        return starts[several], ends[several], table.slice(bounds[keep])

    def same_key(batch: pa.RecordBatch) -> bool:
        first, end = carried[0], batch.num_rows - 1
        return all(first.column(n)[0] == batch.column(n)[end] for n in order)

    for batch in batches:
        if not batch.num_rows:
            continue
        carried.append(batch)
        if same_key(batch):
            continue
        table = pa.Table.from_batches(carried)
        starts, ends, rest = cut(table, last=False)
        if len(starts):
            yield table, starts, ends
        carried = rest.combine_chunks().to_batches()
    if carried:
        table = pa.Table.from_batches(carried)
        starts, ends, _ = cut(table, last=True)
        if len(starts):
            yield table, starts, ends


def spanning_links(near, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect ``n`` points as all their neighbour relations do, but at most ``n - 1`` of them.

    ``near(i, open)`` gives the indices of the points linked with point ``i``
    among those still ``open`` (a boolean array).
    """
    open_ = np.ones(n, dtype=bool)
    left, right = [], []
    for seed in range(n):
        if not open_[seed]:
            continue
        open_[seed] = False
        stack = [seed]
        while stack:
            point = stack.pop()
            found = near(point, open_)
            if len(found):
                open_[found] = False
                left.append(np.full(len(found), point))
                right.append(found)
                stack.extend(found.tolist())
    if not left:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate(left), np.concatenate(right)
