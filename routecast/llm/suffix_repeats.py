"""Removal of passages that occur more than once in a corpus, byte for byte.

Every byte that lies in a string of ``length`` bytes which also starts anywhere
else is removed. Two strings are equal if they are neighbours in a sorted list
of suffixes, but a list of all suffixes would be many times as large as the
corpus. So suffixes are only sorted where a repeat is possible:

1. Each string of ``length`` bytes has an *anchor*, the 50 bytes in it with the
   smallest hash. Equal strings have equal anchors in equal places, so only
   strings whose anchor occurs more than once can repeat. About one anchor for
   every 75 bytes is shuffled, as a few numbers.
2. The surroundings of repeated anchors are gathered by anchor, and their
   suffixes are sorted in a task: by multikey quicksort to a shallow depth, and
   in blind tries where longer prefixes are shared.
3. Anchors that occur very often are dealt over several tasks. What is equal in
   one task is settled there; digests of the rest are compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.session import ship_library

#: A text is named by two hashes, and equal texts are one.
TEXT = ["text_a", "text_b"]
ANCHOR = 50
#: Texts are hashed in pieces of this many bytes, so that long ones need little memory.
PIECE = 1 << 18
PLACE_BITS = np.uint64(20)
ODD = 0x9E3779B97F4A7C15
#: The suffixes of an anchor's surroundings are sorted by words of eight bytes down to this depth.
SHALLOW = 32
#: Surroundings of one anchor, and of all anchors, that are sorted together.
BLOCK_PLACES = 20_000
SORTED_TOGETHER = 4 << 20
#: Pieces of text whose anchors leave a task in one batch.
GATHERED = 2000


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    up, down = np.full(n, ODD, np.uint64), np.full(n, pow(ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def anchors(text: bytes, length: int, powers: tuple[np.ndarray, np.ndarray]) -> Iterator[np.ndarray]:
    """Rows of (hash, first, last): strings that start from first to last have the anchor with this hash.

    The rows hold signed numbers and cover every string of ``length`` bytes once.
    """
    up, down = powers
    span = length - ANCHOR + 1
    for begin in range(0, len(text) - length + 1, PIECE):
        piece = np.frombuffer(text, np.uint8, min(PIECE + length - 1, len(text) - begin), begin)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)])])
        hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(piece) - ANCHOR + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        low = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if span > width:
            low = np.minimum(low[: width - span], low[span - width :])
        places = (low & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1])
        last = np.append(first[1:], len(places)) - 1
        yield np.stack([hashes[places[first]].view(np.int64), first + begin, last + begin])


class BlindTrie:
    """Suffixes in a trie that only knows the places where they part.

    The way down looks at those places alone and ends at one suffix; comparing
    with it once shows where the new suffix leaves the path.
    """

    def __init__(self, text: bytes, length: int):
        self.text, self.length, self.root = text, length, None

    def add(self, start: int) -> None:
        """Insert the suffix at ``start``; equal ones share a leaf, a list of starts."""
        suffix = self.text[start : start + self.length]
        if self.root is None:
            self.root = [start]
            return
        node = self.root
        while isinstance(node, tuple):
            node = node[1].get(suffix[node[0]]) or next(iter(node[1].values()))
        other = self.text[node[0] : node[0] + self.length]
        if suffix == other:
            node.append(start)
            return
        differing = int.from_bytes(suffix, "big") ^ int.from_bytes(other, "big")
        depth = self.length - (differing.bit_length() + 7) // 8
        parent, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            parent, node = node, node[1][suffix[node[0]]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][suffix[depth]] = [start]
            return
        branch = (depth, {other[depth]: node, suffix[depth]: [start]})
        if parent is None:
            self.root = branch
        else:
            parent[1][suffix[parent[0]]] = branch

    def leaves(self) -> Iterator[list[int]]:
        """Lists of equal suffixes, in sorted order."""
        nodes = [self.root] if self.root else []
        while nodes:
            node = nodes.pop()
            if isinstance(node, tuple):
                nodes += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                yield node


def equal_suffixes(text: bytes, starts: np.ndarray, groups: np.ndarray, length: int) -> Iterator[list[int]]:
    """Lists of at least two starts in one group where the next ``length`` bytes are equal."""
    words = np.ndarray(max(len(text) - 7, 0), ">u8", text, strides=(1,))
    for depth in range(0, min(SHALLOW, length // 8 * 8), 8):
        word = words[starts + depth].astype(np.uint64)
        order = np.lexsort((word, groups))
        starts, groups, word = starts[order], groups[order], word[order]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (groups[1:] != groups[:-1]) | (word[1:] != word[:-1])
        groups = np.cumsum(new) - 1
        several = np.bincount(groups, minlength=1)[groups] > 1
        starts, groups = starts[several], groups[several]
    borders = np.flatnonzero(np.diff(groups)) + 1
    for some in np.split(starts, borders) if len(starts) else []:
        trie = BlindTrie(text, length)
        for start in some.tolist():
            trie.add(start)
        yield from (leaf for leaf in trie.leaves() if len(leaf) > 1)


def _compare(rows: pa.Table, length: int) -> Iterator[tuple[int, int, int, int, bytes | None]]:
    """(text_a, text_b, start, stop, digest) of what repeats among the surroundings of whole anchors.

    Rows with a digest stand for single strings that other tasks may hold too.
    """
    keys, blocks = rows.column("anchor").to_numpy(), rows.column("blocks").to_numpy()
    owners: dict[tuple[int, bytes], list[int]] = {}
    for row, (key, near) in enumerate(zip(keys.tolist(), rows.column("near").to_pylist())):
        owners.setdefault((key, near), []).append(row)
    text = b"".join(near for _, near in owners)
    sizes = np.array([len(near) for _, near in owners])
    offsets = np.cumsum(sizes) - sizes
    strings = sizes - length + 1
    group = np.repeat([key for key, _ in owners], strings)
    starts = np.arange(len(group)) + np.repeat(offsets - (np.cumsum(strings) - strings), strings)
    again = np.zeros(len(text), dtype=bool)
    open_ = np.zeros(len(text), dtype=bool)
    wide = np.repeat([blocks[own[0]] > 1 for own in owners.values()], strings)
    open_[starts[wide]] = True
    for equal in equal_suffixes(text, starts, group, length):
        again[equal] = True
        open_[equal[1:]] = False
    ids = list(zip(*(rows.column(name).to_pylist() for name in TEXT)))
    firsts = rows.column("first").to_pylist()
    for own, offset, n in zip(owners.values(), offsets.tolist(), strings.tolist()):
        marked = again[offset : offset + n] | (len(own) > 1)
        edges = np.flatnonzero(np.diff(marked, prepend=False, append=False)).tolist()
        for row in own:
            for a, b in zip(edges[::2], edges[1::2]):
                yield *ids[row], firsts[row] + a, firsts[row] + b - 1 + length, None
        for a in np.flatnonzero(open_[offset : offset + n]).tolist():
            digest = blake2b(text[offset + a : offset + a + length], digest_size=16).digest()
            yield *ids[own[0]], firsts[own[0]] + a, firsts[own[0]] + a + length, digest


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that end where the anchor changes and hold about ``SORTED_TOGETHER`` bytes at least."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < SORTED_TOGETHER:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column("anchor").to_numpy()
        end = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if end:
            yield table.slice(0, end)
            # A copy, so that the rows already seen can be freed.
            held = table.slice(end).take(pa.array(range(len(keys) - end))).to_batches()
            size = sum(part.nbytes for part in held)
    if held:
        yield pa.Table.from_batches(held)


def _gathered(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _find_spans(texts: DataFrame, length: int) -> DataFrame:
    """The repeated strings of every text, as ``spans``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held = _powers(PIECE + length), []

        def rows() -> pa.RecordBatch:
            columns = np.concatenate(held, axis=1)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "first", "last", *TEXT])

        for batch in batches:
            for *name, text in zip(*(batch.column(n).to_pylist() for n in TEXT), batch.column("own").field("text")):
                for part in anchors(text.as_py(), length, powers):
                    held.append(np.concatenate([part, np.full((part.shape[1], 2), name).T]))
                    if len(held) == GATHERED:
                        yield rows()
        if held:
            yield rows()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                columns = [*(batch.column(n).to_pylist() for n in TEXT), batch.column("own").field("text"), batch.column("places")]
                for a, b, text, places in zip(*columns):
                    if places.is_valid:
                        data = text.as_py()
                        for anchor, first, last, blocks in zip(*(c.to_pylist() for c in places.values.flatten())):
                            yield anchor, first, blocks, a, b, data[first : last + length]

        numbers = [pa.field(name, pa.int64()) for name in ("anchor", "first", "blocks", *TEXT)]
        return _gathered(rows(), pa.schema([*numbers, pa.field("near", pa.binary())]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = [pa.field(name, pa.int64()) for name in (*TEXT, "start", "stop")]
        rows = chain.from_iterable(_compare(table, length) for table in _whole_anchors(batches))
        return _gathered(rows, pa.schema([*numbers, pa.field("digest", pa.binary())]))

    found = texts.mapInArrow(find, "anchor long, first long, last long, text_a long, text_b long")
    often = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_PLACES).alias("blocks")
    places = (
        found.join(often, "anchor")
        .groupBy(*TEXT)
        .agg(F.collect_list(F.struct("anchor", "first", "last", blocks)).alias("places"))
    )
    near = texts.join(places, TEXT, "left").mapInArrow(
        cut, "anchor long, first long, blocks long, text_a long, text_b long, near binary"
    )
    block = F.pmod(F.xxhash64(*TEXT, "first"), F.col("blocks"))
    repeats = near.withColumn("block", block).repartition("anchor", "block").sortWithinPartitions("block", "anchor").mapInArrow(
        compare, "text_a long, text_b long, start long, stop long, digest binary"
    )
    # Rows without a digest are settled and stand alone here.
    settled = F.col("digest").isNull()
    alike = Window.partitionBy("digest", *[F.when(settled, F.col(name)) for name in (*TEXT, "start")])
    spans = repeats.withColumn("n", F.count(F.lit(1)).over(alike)).where(settled | (F.col("n") > 1))
    return spans.groupBy(*TEXT).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join spans that touch and cut them out of their text; texts with copies are left out."""
    for batch in batches:
        batch = batch.filter(pa.compute.equal(batch.column("own").field("copies"), 1))
        kept, removed = [], []
        for text, spans in zip(batch.column("own").field("text"), batch.column("spans").to_pylist()):
            joined: list[dict] = []
            for span in spans or ():
                if joined and span["start"] <= joined[-1]["stop"]:
                    joined[-1]["stop"] = max(joined[-1]["stop"], span["stop"])
                else:
                    joined.append(span)
            data = text.as_py()
            ends = [0, *[span["stop"] for span in joined]]
            kept.append(b"".join(data[a:b] for a, b in zip(ends, [*[span["start"] for span in joined], len(data)])))
            removed.append(joined)
        size = pa.compute.binary_length(batch.column("own").field("text")).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("own").field("doc_id"), size, pa.array(removed, batch.schema.field("spans").type), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "spans", "kept"],
        )


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Documents without the strings of ``length`` bytes that occur more than once, in any document or in one.

    ``docs`` needs doc_id and text; other columns are ignored. Returns for every
    row the doc_id, n_bytes of the whole text, the removed spans (start and stop
    in bytes, apart from each other) and what is kept, as bytes, since a span may
    cut a character in two. All occurrences go, the first one too, so of equal
    texts of ``length`` bytes or more nothing is kept. Null texts are empty.
    """
    ship_library(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", text.alias("text")).select(
        "*", F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b")
    )
    # One column for all that is known of a text: every step below then reads the same shuffle of the texts.
    own = F.struct(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    texts = rows.groupBy(*TEXT).agg(own.alias("own"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start: bigint, stop: bigint>>"
    changed = texts.join(_find_spans(texts, length), TEXT, "left").mapInArrow(
        _remove, f"doc_id {doc_type}, n_bytes long, spans {spans}, kept binary"
    )
    # Copies are removed whole or are too short to hold a repeat, so they need no search.
    copied = rows.groupBy(*TEXT).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(*TEXT)
    size, short = F.octet_length("text").cast("long").alias("n_bytes"), F.octet_length("text") < length
    copies = rows.select("doc_id", size, F.when(short, F.col("text")).alias("text"), *TEXT).join(copied, TEXT, "left_semi")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("stop")))
    return changed.union(
        copies.select(
            "doc_id", "n_bytes", F.when(F.col("text").isNull(), whole).otherwise(F.array().cast(spans)).alias("spans"),
            F.coalesce("text", F.lit(b"")).alias("kept"),
        )
    )
