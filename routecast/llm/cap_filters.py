"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it when it points almost that way.
Vectors at a small angle pass common filters, others rarely do, so only
vectors with a common filter are compared. The directions are structured: each
is the joint of one codeword for the first half and one for the second half of
a rotated vector, so the best of ``codewords ** 2`` directions are listed from
the sorted scores of ``2 * codewords`` short products (list decoding) instead
of being scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.llm.blocks import BLOCK, PART_A, PART_B, deal_blocks, key_runs, spanning_links
from routecast.llm.components import connected_components
from routecast.session import ship_library
from routecast.sources.storage import lineage_cut

#: Runs of up to this many vectors give all their linked pairs, longer ones only as many as connect them.
SHORT_RUN = 32


@lru_cache(maxsize=8)
def product_codes(width: int, codes: int, codewords: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every code a rotation and the codewords of both halves; the same in every process."""
    out = []
    half = (width + 1) // 2
    for code in range(codes):
        random = np.random.default_rng([width, code])
        rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        halves = []
        for size in (half, width - half):
            words = random.normal(size=(codewords, size))
            norms = np.linalg.norm(words, axis=1, keepdims=True)
            halves.append(words / np.where(norms > 0, norms * np.sqrt(2), 1))
        out.append((rotation, *halves))
    return out


def exceeding_filters(unit: np.ndarray, codes: int, codewords: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) of every filter that a unit vector exceeds.

    In each code a vector's threshold lies ``slack`` below its own best score,
    so no vector is left without filters because it happens to lie between the
    codewords.
    """
    rows, filters = [], []
    for code, (rotation, first, second) in enumerate(product_codes(unit.shape[1], codes, codewords)):
        turned = unit @ rotation
        head = turned[:, : first.shape[1]] @ first.T
        tail = turned[:, first.shape[1] :] @ second.T
        order = np.argsort(-tail, axis=1)
        tail = np.take_along_axis(tail, order, axis=1)
        threshold = head.max(axis=1) + tail[:, 0] - slack
        # Codewords of the first half that reach the threshold with the best second half at least.
        row, word = np.nonzero(head + tail[:, :1] >= threshold[:, None])
        row_, rank = np.nonzero(head[row, word][:, None] + tail[row] >= threshold[row][:, None])
        rows.append(row[row_])
        filters.append((code * codewords + word[row_]) * codewords + order[row[row_], rank])
    rows, filters = np.concatenate(rows), np.concatenate(filters)
    order = np.lexsort((filters, rows))
    return rows[order], filters[order].astype(np.int32)


def codewords_for(rows: int) -> int:
    """Codewords for groups of up to ``rows`` vectors.

    They grow with the square root of the rows, and the filters with the rows, so
    that a filter does not fill up with unrelated vectors. From 128 to 1,024
    codewords, each doubling lets two random vectors meet a third as often, while
    none of 2,000 random pairs at a cosine of 0.98 is missed. More than 16,384
    would number more filters than an integer holds.
    """
    wanted = 128 * max(1.0, rows / 8000) ** 0.5
    return min(2 ** int(np.ceil(np.log2(wanted))), 16384)


def _usable(vector: Column) -> Column:
    """True for vectors with a direction: no null, no non-finite component, not all zero."""
    bad = F.exists(
        vector,
        lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))),
    )
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _unit(column: pa.Array | pa.ChunkedArray, start: int, end: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.slice(start, end - start).flatten().to_numpy(zero_copy_only=False)
    return _scaled(flat.reshape(end - start, -1))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors along the last axis in double precision and with length 1."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _earlier_common(filters: list[np.ndarray], this: int) -> np.ndarray:
    """Whether two of the rows already share a filter below ``this``, for all pairs."""
    earlier = [f[f < this] for f in filters]
    names, place = np.unique(np.concatenate(earlier), return_inverse=True)
    table = np.zeros((len(filters), len(names)), dtype=np.float32)
    table[np.repeat(np.arange(len(filters)), [len(f) for f in earlier]), place] = 1
    return table @ table.T > 0


def short_run_links(
    vectors: pa.ListArray, filters: pa.ListArray, names: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of rows in runs of few rows, each pair in the run of its smallest common filter only.

    Most filters hold a handful of vectors, so all runs of one length are multiplied at once.
    """
    values, at = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()
    sizes, widths = ends - starts, np.diff(at)[starts]
    left, right = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for size, width in np.unique(np.stack([sizes, widths]), axis=1).T:
        runs = starts[(sizes == size) & (widths == width)]
        for part in np.array_split(runs, 1 + (len(runs) * int(size * width) >> 20)):
            rows = part[:, None] + np.arange(size)
            unit = _scaled(values[at[rows][..., None] + np.arange(width)])
            run, i, j = np.nonzero(np.triu(unit @ unit.transpose(0, 2, 1) >= threshold, 1))
            left.append(rows[run, i])
            right.append(rows[run, j])
    left, right = np.concatenate(left), np.concatenate(right)
    held, begin = filters.values.to_numpy(), filters.offsets.to_numpy().astype(np.int64)

    def earlier(rows: np.ndarray) -> np.ndarray:
        """(pair, filter) as one number for every filter of a row below that of its run."""
        counts = begin[rows + 1] - begin[rows]
        pair = np.repeat(np.arange(len(rows)), counts)
        found = held[np.arange(counts.sum()) + np.repeat(begin[rows] - (np.cumsum(counts) - counts), counts)]
        below = found < names[rows][pair]
        return (pair[below] << 32) + found[below]

    both = np.sort(np.concatenate([earlier(left), earlier(right)]))
    first = np.ones(len(left), dtype=bool)
    first[both[1:][both[1:] == both[:-1]] >> 32] = False
    return left[first], right[first]


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
    threshold: float = 0.98,
    codes: int = 4,
    codewords: int | None = None,
    slack: float = 0.03,
    block_rows: int = 2000,
) -> DataFrame:
    """Link vectors of one group whose cosine is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    with it), ``component_id`` (the smallest id that can be reached over links,
    itself included) and ``kept`` (it is that smallest one). The cosine of every
    candidate pair is computed in double precision, so no pair below the
    threshold is linked; the defaults miss less than one pair in a thousand at a
    cosine of 0.98 and fewer above. ``codewords`` follows the largest group unless
    it is given; for lower thresholds raise ``slack``.

    Equal vectors are compared once and counted with their number. A frequent
    filter is split into pairs of blocks of ``block_rows``. Vectors that are
    null, zero or hold null or non-finite components, rows without a group and
    vectors of another length link with nothing. Different vectors under one id
    are linked each by itself; a row without an id takes part, but never names a
    component of others. Other columns are ignored.
    """
    ship_library(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).alias("vec"),
        F.when(_usable(F.col(vector_col)), F.col(vector_col)).alias("vector"),
        F.col(group_col).alias("label"),
    )
    usable = rows.where("label is not null and vector is not null")
    distinct = lineage_cut(
        usable.groupBy("label", "vector")
        .agg(F.min("vec").alias("vec"), F.count(F.lit(1)).alias("copies"))
        .withColumn("point", F.monotonically_increasing_id())
    )
    if codewords is None:
        largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
        codewords = codewords_for(largest or 0)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == width)))
                for start in range(0, part.num_rows, 256):
                    piece = part.slice(start, 256)
                    row, found = exceeding_filters(
                        _unit(piece.column("vector"), 0, piece.num_rows), codes, codewords, slack
                    )
                    counts = np.bincount(row, minlength=piece.num_rows)
                    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*piece.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(found))],
                        names=[*piece.schema.names, "filters"],
                    )

    group_type = distinct.schema["label"].dataType.simpleString()
    vector_type = distinct.schema["vector"].dataType.simpleString()
    decoded = distinct.select("label", "vector", "point", "copies").mapInArrow(
        decode, f"label {group_type}, vector {vector_type}, point long, copies long, filters array<int>"
    )
    candidates = decoded.select(
        F.xxhash64("label", F.size("vector")).alias("space"),
        F.explode("filters").alias("filter"),
        "point", "copies", "vector", "filters",
    )
    keys = ["space", "filter"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts, ends in key_runs(batches, keys):
            table = table.combine_chunks()
            points, copies = (table.column(n).to_numpy() for n in ("point", "copies"))
            names, blocks = table.column("filter").to_numpy(), table.column(BLOCK).to_numpy()
            across = table.column(PART_A).to_numpy() != table.column(PART_B).to_numpy()
            held = table.column("filters").combine_chunks()
            short = (ends - starts <= SHORT_RUN) & ~across[starts]
            left, right = short_run_links(
                table.column("vector").combine_chunks(), held, names, starts[short], ends[short], threshold
            )
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [
                (points[left], points[left], copies[right]),
                (points[right], points[right], copies[left]),
                (points[left], points[right], np.zeros(len(left), dtype=np.int64)),
            ]
            for start, end in zip(starts[~short], ends[~short]):
                unit = _unit(table.column("vector"), start, end)
                linked = unit @ unit.T >= threshold
                np.fill_diagonal(linked, False)
                if across[start]:
                    own = blocks[start:end]
                    linked &= own[:, None] != own[None, :]
                if not linked.any():
                    continue
                # Most rows of a filter have no link in it, and need no look at their other filters.
                near = np.flatnonzero(linked.any(axis=1))
                linked = linked[np.ix_(near, near)]
                near += start
                left, right = spanning_links(lambda i, open_: np.flatnonzero(linked[i] & open_), len(near))
                lists = [held[int(i)].values.to_numpy() for i in near]
                counted = linked & ~_earlier_common(lists, names[start])
                here = points[near]
                out.append((here, here, counted @ copies[near]))
                out.append((here[left], here[right], np.zeros(len(left), dtype=np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*out)], names=["a", "b", "links"]
            )

    found = lineage_cut(
        deal_blocks(candidates, keys, "point", block_rows)
        .mapInArrow(verify, "a long, b long, links long")
        .groupBy("a", "b")
        .agg(F.sum("links").alias("links"))
    )
    links = found.where("a = b").select(F.col("a").alias("point"), "links")
    components = connected_components(found.where("a <> b").select("a", "b"))
    joined = distinct.join(links, "point", "left").join(
        components.withColumnRenamed("node", "point"), "point", "left"
    )
    # Vectors have numbers of their own, since ids may repeat; a component is named by its smallest id.
    named = joined.groupBy(F.coalesce("component", "point").alias("component")).agg(F.min("vec").alias("component_id"))
    points = (
        joined.withColumn("component", F.coalesce("component", "point"))
        .join(named, "component")
        .select("label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    result = rows.join(points, ["label", "vector"], "left").select(
        F.col("vec").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec").alias("component_id"),
    )
    return result.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
