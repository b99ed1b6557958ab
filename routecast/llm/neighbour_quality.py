"""Document quality by a vote of the most similar labelled documents.

Documents are compared in a latent semantic space: counts of short character
strings and of character patterns, reduced to the directions in which labelled
documents differ most. The labelled vectors are few enough to send to every
task, where each document's cosine with all of them is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.session import ship_library

BUCKETS = 2048
#: Weight of the column that counts words repeating the word before them.
REPEATS = 4.0
COLUMNS = 2 * BUCKETS + 1
#: Kinds of bytes for character patterns: letters, digits and white space each count as one, signs as themselves.
KIND = np.arange(256, dtype=np.uint32)
KIND[ord("a") : ord("z") + 1] = ord("a")
KIND[128:] = ord("a")
KIND[ord("A") : ord("Z") + 1] = ord("A")
KIND[ord("0") : ord("9") + 1] = ord("0")
KIND[[9, 11, 12, 13]] = 32


@dataclass(frozen=True)
class Neighbours:
    """The latent space and the labelled vectors in it."""

    weights: np.ndarray  # of each counted string
    axes: np.ndarray  # strings x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length 1
    labels: np.ndarray


def string_counts(text: str) -> np.ndarray:
    """Damped counts of a text: three-byte strings and four-byte patterns, hashed to ``BUCKETS`` columns each, and repeated words."""
    raw = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    counts = np.zeros(COLUMNS)
    for start in range(0, len(raw), 1_000_000):
        part = raw[start : start + 1_000_003]
        for offset, letters, size in ((0, part.astype(np.uint32), 3), (BUCKETS, KIND[part], 4)):
            if len(letters) < size:
                continue
            code = np.zeros(len(letters) - size + 1, dtype=np.uint32)
            for i in range(size):
                code = code * np.uint32(16777619) + letters[i : i + len(code)] + np.uint32(1)
            code = (code * np.uint32(2654435769)) >> np.uint32(21)
            counts[offset : offset + BUCKETS] += np.bincount(code, minlength=BUCKETS)
    counts = np.log1p(counts * (1000 / max(len(raw), 1)))
    words = text.split()
    # One repeated word in a short text is no pattern, so this share is taken of 1000 bytes at least.
    counts[-1] = REPEATS * np.log1p(sum(map(eq, words, words[1:])) * (1000 / max(len(raw), 1000)))
    return counts


def project(texts: list[str], weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Latent vectors of length 1; texts without a direction (empty ones) are all zero."""
    counts = np.array([string_counts(t) for t in texts]).reshape(len(texts), -1) * weights
    vectors = counts @ axes
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def learn_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = 3000,
    dimensions: int = 64,
) -> Neighbours:
    """Build the latent space from at most ``max_documents`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1, documents without an id and labels without a
    document are ignored.
    """
    ship_library(docs.sparkSession)
    chosen = (
        labels.select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("label"))
        .where("doc is not null and label in (0, 1)")
        .orderBy(F.xxhash64("doc"), "doc")
        .limit(max_documents)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [string_counts(t.as_py() or "").astype(np.float32).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(counts, pa.binary())], names=["label", "counts"])

    rows = (
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "doc")
        .select("doc", "text", "label")
        .mapInArrow(count, "label int, counts binary")
        .toArrow()
    )
    if not rows.num_rows:
        empty = np.zeros((COLUMNS, 1), dtype=np.float32)
        return Neighbours(np.ones(COLUMNS), empty, np.zeros((0, 1)), np.zeros(0))
    table = np.frombuffer(b"".join(rows.column("counts").to_pylist()), dtype=np.float32).reshape(rows.num_rows, -1)
    weights = np.log((1 + len(table)) / (1 + (table > 0).sum(axis=0))) + 1
    table = table * weights.astype(np.float32)
    # The leading right singular vectors, from the smaller of the two product matrices.
    if len(table) <= table.shape[1]:
        values, left = np.linalg.eigh((table @ table.T).astype(np.float64))
        axes = table.T @ left[:, ::-1][:, :dimensions] / np.sqrt(np.maximum(values[::-1][:dimensions], 1e-9))
    else:
        axes = np.linalg.eigh((table.T @ table).astype(np.float64))[1][:, ::-1][:, :dimensions]
    vectors = table @ axes
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Neighbours(weights, axes, vectors / np.where(norms > 0, norms, 1), rows.column("label").to_numpy())


def vote(vectors: np.ndarray, model: Neighbours, voters: int, sharpness: float) -> np.ndarray:
    """Share of label 1 among each vector's most similar labelled ones, weighted by similarity."""
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    cosine = vectors @ model.vectors.T
    n = min(voters, cosine.shape[1])
    nearest = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
    weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-6) ** sharpness
    return np.clip((weight * model.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def quality(text: Column, model: Neighbours, voters: int = 15, sharpness: float = 8.0, block: int = 256) -> Column:
    """Quality of whole texts from 0 to 1, by the labels of the ``voters`` most similar labelled documents.

    Cosines are computed for ``block`` documents at a time. Null and empty texts
    resemble nothing and get the labelled documents' share of label 1; without
    labelled documents every score is 0.5.
    """

    shared = model
    prior = float(model.labels.mean()) if len(model.labels) else 0.5

    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            scores = np.empty(len(texts))
            for start in range(0, len(texts), block):
                part = [t.as_py() or "" for t in texts[start : start + block]]
                vectors = project(part, shared.weights, shared.axes)
                found = vote(vectors, shared, voters, sharpness)
                scores[start : start + len(part)] = np.where(vectors.any(axis=1), found, prior)
            yield pa.array(scores)

    return F.arrow_udf(score, "double")(text)
