"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

Fingerprints that differ in at most ``radius`` bits agree in several of their
parts, so every fingerprint is sent to one shard for each choice of parts. A
shard keeps its fingerprints in a BK-tree, where a child hangs on its parent by
their integer Hamming distance: a search only follows the edges within
``radius`` of the distance it measured itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.llm.blocks import deal_blocks, key_runs, spanning_links
from routecast.llm.components import connected_components
from routecast.session import ship_library
from routecast.sources.storage import lineage_cut

SEED = 42
#: A tree node splits only above this many fingerprints; fewer are compared at once.
LEAF = 512


def simhash(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, each hashed with XXH64; 0 without words.

    Only A-Z are lower-cased and only ASCII white space parts words, as bytes
    methods do. A bit is set if it is set in more than half of the hashes.
    """
    import xxhash

    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(s, SEED) for s in map(b" ".join, zip(*(words[i:] for i in range(n))))], dtype=np.uint64
    )
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536, None].view(np.uint8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(text: Column, shingle_words: int) -> Column:
    """SimHash fingerprints of whole texts as signed longs; a null text counts as empty."""

    def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            yield pa.array([simhash(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(compute, "long")(text)


def grow_tree(prints: np.ndarray, members: np.ndarray):
    """A BK-tree over ``members`` (indices into ``prints``): an array of them, or (parent, children by distance)."""
    if len(members) <= LEAF:
        return members
    parent, rest = members[0], members[1:]
    distance = np.bitwise_count(prints[rest] ^ prints[parent])
    return parent, {int(d): grow_tree(prints, rest[distance == d]) for d in np.unique(distance)}


def search_tree(tree, prints: np.ndarray, wanted: np.uint64, radius: int) -> np.ndarray:
    """Members of the tree within ``radius`` bits of ``wanted``."""
    found, nodes = [], [tree]
    while nodes:
        node = nodes.pop()
        if isinstance(node, tuple):
            parent, children = node
            distance = int(np.bitwise_count(prints[parent] ^ wanted))
            if distance <= radius:
                found.append([parent])
            nodes += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        else:
            found.append(node[np.bitwise_count(prints[node] ^ wanted) <= radius])
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, dtype=np.int64)


def _part_keys(fingerprint: Column, radius: int, parts: int) -> Column:
    """One (choice, bits) for each choice of ``parts - radius`` parts of the fingerprint."""
    borders = [64 * i // parts for i in range(parts + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(parts), parts - radius)):
        mask = sum(((1 << (borders[i + 1] - borders[i])) - 1) << borders[i] for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), fingerprint.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    parts: int = 5,
    shard_rows: int = 20_000,
) -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``radius`` of 64 bits are
    linked; ``component_id`` is the smallest id that links lead to, itself
    included. ``fingerprint`` is a long. Every link is found: with ``parts``
    above ``radius``, such fingerprints agree in ``parts - radius`` parts at
    least. More parts make shards smaller and their number larger.

    Equal fingerprints are searched once, and a shard above ``shard_rows`` is
    dealt out in pairs of blocks. Null and empty texts have fingerprint 0 and
    are linked like others. Rows that repeat an id share its group; rows without
    an id belong to the group of their fingerprint, or to none (null) if no row
    there has an id. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint"))
    groups = _with_groups(rows, radius, parts, shard_rows)
    return groups.select(F.col("doc").alias(id_col), "fingerprint", "component_id")


def _with_groups(rows: DataFrame, radius: int = 3, parts: int = 5, shard_rows: int = 20_000) -> DataFrame:
    """Rows of (doc, fingerprint, ...) with ``component_id`` and ``component``, a fingerprint that only their group has."""
    ship_library(rows.sparkSession)
    rows = lineage_cut(rows)
    distinct = rows.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    candidates = distinct.select("fingerprint", F.explode(_part_keys(F.col("fingerprint"), radius, parts)).alias("key"))
    candidates = candidates.select("key.choice", "key.bits", "fingerprint")
    keys = ["choice", "bits"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts, ends in key_runs(batches, keys):
            signed = table.column("fingerprint").to_numpy()
            left, right = [], []
            for start, end in zip(starts, ends):
                prints = signed[start:end].view(np.uint64)
                if end - start == 2:
                    if int(prints[0] ^ prints[1]).bit_count() <= radius:
                        left.append(signed[start : start + 1])
                        right.append(signed[start + 1 : end])
                    continue
                tree = grow_tree(prints, np.arange(end - start))

                def near(i: int, open_: np.ndarray) -> np.ndarray:
                    found = search_tree(tree, prints, prints[i], radius)
                    return found[open_[found]]

                a, b = spanning_links(near, end - start)
                left.append(signed[start:end][a])
                right.append(signed[start:end][b])
            if left:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"]
                )

    links = deal_blocks(candidates, keys, "fingerprint", shard_rows).mapInArrow(link, "a long, b long")
    grouped = connected_components(links).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(grouped, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = joined.join(named, "component").select("fingerprint", "component_id", "component")
    return rows.join(groups, "fingerprint")


def one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, **options
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows without an id stay. A repeated row of a document that stays is dropped.
    Rows that share an id but not their group are different documents, and each
    group keeps its own. ``options`` are those of :func:`simhash_groups`.
    """
    doc, text_key = F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_key")
    rows = docs.select(doc, text_key, fingerprints(F.col(text_col), shingle_words).alias("fingerprint"))
    firsts = _with_groups(rows, **options).where("doc = component_id").groupBy("component", "doc").agg(
        F.min("text_key").alias("text_key")
    )
    keys = ["doc", "text_key"]
    kept = docs.select(F.struct("*").alias("row"), doc, text_key).join(firsts, keys, "left_semi").dropDuplicates(keys)
    return kept.select("row.*").unionByName(docs.where(F.col(id_col).isNull()))
