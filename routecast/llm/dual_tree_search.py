"""Exact ranked search of many items over all documents with two trees.

Every item gets its best documents by a sum over shared terms: the term's weight
times how much of the document it makes up. Items lie in one tree and each batch
of documents in another; a node of either holds the largest value of every
coordinate below it. The product of two nodes is more than any score between
them, so where it stays under the weakest of the items' kth best scores so far,
all pairs below are skipped at once. Nothing is approximated.

Values are whole numbers below 2**53, which doubles hold exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from routecast.session import ship_library

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A to Z change case.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
SPLIT_BYTES = 1 << 20
ITEM_LEAF, DOCUMENT_LEAF = 8, 16
#: Bound on the cells of one batch of documents.
BATCH_CELLS = 1 << 23
NULL_ID = -(1 << 63)


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a whole text, in lists of bounded length."""
    folded = (text or b"").translate(FOLD)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + SPLIT_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


@dataclass
class Node:
    """Rows of a table of coordinates under one roof, with the largest value of each coordinate."""

    rows: np.ndarray
    top: np.ndarray
    parts: list[Node] = field(default_factory=list)


def build_tree(values: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Node:
    """Halve the rows again and again by a coordinate that about half of them have."""
    rows = np.arange(len(values)) if rows is None else rows
    own = values[rows]
    node = Node(rows, own.max(axis=0))
    if len(rows) > leaf:
        held = own > 0
        chosen = held[:, np.abs(held.sum(axis=0) - len(rows) / 2).argmin()]
        if not len(rows) / 8 <= chosen.sum() <= len(rows) * 7 / 8:
            chosen = np.arange(len(rows)) < len(rows) // 2
        node.parts = [build_tree(values, leaf, rows[chosen]), build_tree(values, leaf, rows[~chosen])]
    return node


class Ranking:
    """The best documents of every item so far."""

    def __init__(self, weights: np.ndarray, k: int):
        self.weights, self.k = weights, k
        self.tree = build_tree(weights, ITEM_LEAF)
        #: An item's kth best score, or 1 while it has fewer, since a score has to be above 0.
        self.weakest = np.ones(len(weights))
        self.scores = [np.empty(0)] * len(weights)
        self.ids = [np.empty(0, dtype=np.int64)] * len(weights)

    def add(self, values: np.ndarray, ids: np.ndarray) -> None:
        """Search a batch of documents, given by coordinates and id."""
        pairs = [(self.tree, build_tree(values, DOCUMENT_LEAF))]
        while pairs:
            items, documents = pairs.pop()
            if items.top @ documents.top < self.weakest[items.rows].min():
                continue
            if documents.parts and (len(documents.rows) >= len(items.rows) or not items.parts):
                pairs += [(items, part) for part in documents.parts]
            elif items.parts:
                pairs += [(part, documents) for part in items.parts]
            else:
                self._compare(items, values[documents.rows], ids[documents.rows])

    def _compare(self, items: Node, values: np.ndarray, ids: np.ndarray) -> None:
        used = np.flatnonzero(items.top)
        scores = self.weights[np.ix_(items.rows, used)] @ values[:, used].T
        for item, found in zip(items.rows, scores):
            good = found >= self.weakest[item]
            if not good.any():
                continue
            all_scores = np.concatenate([self.scores[item], found[good]])
            all_ids = np.concatenate([self.ids[item], ids[good]])
            best = np.lexsort((all_ids, -all_scores))[: self.k]
            self.scores[item], self.ids[item] = all_scores[best], all_ids[best]
            if len(best) == self.k:
                self.weakest[item] = all_scores[best[-1]]


def _statistics(docs: DataFrame, index: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all, and documents with each term of ``index``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(index) + 2, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                length, seen = 0, set()
                for some in terms(text.as_py()):
                    length += len(some)
                    seen.update(map(index.get, some))
                seen.discard(None)
                holding[list(seen)] += 1
                holding[-2:] += [length > 0, length]
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(holding[used])], names=["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(index) + 2, dtype=np.int64)
    for row in found.collect():
        totals[row.term] = row.n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _coordinates(texts: pa.Array, index: dict[bytes, int], n_docs: int, n_terms: int) -> np.ndarray:
    """How much of each document every term of ``index`` makes up, long documents counting less."""
    values = np.zeros((len(texts), len(index)))
    for row, text in enumerate(texts):
        length, found = 0, []
        for some in terms(text.as_py()):
            length += len(some)
            found.append(np.fromiter((i for i in map(index.get, some) if i is not None), dtype=np.int64))
        if found:
            used, times = np.unique(np.concatenate(found), return_counts=True)
            mass = 50 + 50 * length * n_docs // n_terms
            values[row, used] = 10**9 * times // (1000 * times + 20 * mass)
    return values


def _search(docs: DataFrame, items: dict, k: int, id_type: str, arrow_type: pa.DataType) -> DataFrame:
    """The k best documents of a task's share for each of ``items`` (a set of terms by item id)."""
    index = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    n_docs, n_terms, holding = _statistics(docs, index)
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding]
    item_ids, item_terms = list(items), [sorted(map(index.get, found)) for found in items.values()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(item_ids), len(index)))
        for row, used in enumerate(item_terms):
            weights[row, used] = np.array(weight)[used]
        ranking = Ranking(weights, k)
        step = min(1024, max(DOCUMENT_LEAF, BATCH_CELLS // len(index)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ids = part.column("doc_id").fill_null(NULL_ID).to_numpy()
                ranking.add(_coordinates(part.column("text"), index, n_docs, n_terms), ids)
        for item_id, scores, ids in zip(item_ids, ranking.scores, ranking.ids):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([item_id] * len(ids), arrow_type), pa.array(ids, mask=ids == NULL_ID),
                    pa.array(scores.astype(np.int64)),
                ],
                names=["item_id", "doc_id", "score"],
            )

    return docs.mapInArrow(search, f"item_id {id_type}, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50, items_at_once: int = 1000) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank from 1, doc_id and score.

    ``docs`` needs doc_id (a whole number) and text, ``items`` item_id and text;
    other columns are ignored. A term counts by how rare it is among all
    documents, and by its share of a document. Documents with a score of 0 are
    left out; equal scores are ranked by doc_id, a null first. Null and empty
    texts have no terms. Repeated documents are ranked each; rows that repeat an
    item_id are one item with the terms of all.

    Documents are read where they lie and only the best of each task are
    shuffled. Items are sent to the tasks, ``items_at_once`` in one go.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = items.select("item_id", F.col("text").cast("binary").alias("text"))
    kind = items.schema["item_id"].dataType
    rounds = math.ceil(items.select("item_id").distinct().count() / items_at_once)
    found = docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, doc_id long, score long")
    for turn in range(rounds):
        chosen: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == turn).collect():
            chosen.setdefault(row.item_id, set()).update(*terms(row.text and bytes(row.text)))
        chosen = {item_id: found_terms for item_id, found_terms in chosen.items() if found_terms}
        if chosen:
            found = found.union(_search(docs, chosen, k, kind.simpleString(), to_arrow_type(kind)))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
