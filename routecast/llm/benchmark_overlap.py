"""Training documents that repeat passages of a benchmark, found by spaced seeds.

A spaced seed is a fixed mask over a run of words: the words at its marked
positions are hashed, the others are ignored. A passage in which a few words
were replaced still agrees with the benchmark under some mask at some position,
where an unbroken run of words of the same length would fail. Every common hash
is only a hint: the whole item is then laid beside the document there and
compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.session import ship_library

#: All ways to mark 3 of 5 neighbouring words. Where half of eight or more words agree, some five in a row hold three
#: that do, so replaced words never hide such a passage.
MASKS = ("111", "1101", "1011", "11001", "10101", "10011")
#: Agreeing words that a jump to another place of the document must gain; a shift by a few words costs less.
JUMP = 6
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces between words.
SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
ANY_SPACELESS = re.compile(f"[{SPACELESS}]")
WORD = re.compile(r"\w+")
WORD_OR_CHARACTER = re.compile(rf"[^\W{SPACELESS}]+|(?=\w)[{SPACELESS}]")
OVERLAP = (
    "item_id long, first_word int, matched_words int, item_words int, coverage double"
)


class SeedIndex:
    """Hashes of a block of benchmark items under every mask, and the words to verify them."""

    def __init__(self, items: list[tuple[int, str]], masks: tuple[str, ...], min_words: int) -> None:
        self.vocabulary: dict[str, int] = {}
        self.ids = [item for item, _ in items]
        self.words = [
            np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)], dtype=np.int64)
            for _, text in items
        ]
        self.sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.concatenate([np.empty(0, dtype=np.int64), *self.words])
        span = max(map(len, masks))
        # An item too short for the masks or for replaced words is looked up by all of its words.
        seeded = max(min_words, span)
        short = {len(w) for w in self.words if 0 < len(w) < seeded}
        self.masks = [np.flatnonzero([m == "1" for m in mask]) for mask in masks]
        self.masks += [np.arange(n) for n in sorted(short)]
        # A word has another code at each marked position, so a hash is the sum of codes.
        shape = max(map(len, self.masks)), len(self.vocabulary) + 1
        self.codes = np.random.default_rng(11).integers(0, 2**64, shape, dtype=np.uint64)
        self.seeds = []
        for number, mask in enumerate(self.masks):
            hashes, where = [], []
            for item, ids in enumerate(self.words):
                if len(ids) >= seeded if number < len(masks) else len(ids) == len(mask):
                    found = self.hashes(self.codes[:, ids], mask)
                    hashes.append(found)
                    where += [(item, at) for at in range(len(found))]
            merged = np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)
            order = np.argsort(merged, kind="stable")
            item, at = np.array(where, dtype=np.int64).reshape(-1, 2)[order].T
            known, starts, times = np.unique(merged[order], return_index=True, return_counts=True)
            # The first bits of a hash tell most unknown ones without a search, so they grow with the seeds.
            cut = np.uint64(64 - min(max(20, len(known).bit_length() + 3), 26))
            seen = np.zeros(1 << (64 - int(cut)), dtype=bool)
            seen[(known >> cut).astype(np.int64)] = True
            self.seeds.append((known, starts, times, (item << 32) + (1 << 31) - at, seen, cut))

    def hashes(self, codes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The hash of the marked words at every position that the mask fits, from the codes of all words."""
        n = max(0, codes.shape[1] - int(mask[-1]))
        total = np.zeros(n, dtype=np.uint64)
        for own, place in zip(codes, mask):
            total += own[place : place + n]
        return total

    def hits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the offsets of their first words in the document for all common hashes, sorted, each pair once."""
        found = [np.empty(0, dtype=np.int64)]
        codes = self.codes[:, ids]
        for mask, (known, starts, times, where, seen, cut) in zip(self.masks, self.seeds):
            hashes = self.hashes(codes, mask)
            at = np.flatnonzero(seen[(hashes >> cut).astype(np.int64)])
            # A hash above all known ones is compared with the last of them.
            seed = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            same = known[seed] == hashes[at]
            at, seed = at[same], seed[same]
            found.append(where[stretches(starts[seed], times[seed])] + np.repeat(at, times[seed]))
        pairs = np.unique(np.concatenate(found))
        return pairs >> 32, (pairs & 0xFFFFFFFF) - (1 << 31)

    def agreeing(self, ids: np.ndarray, items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How many words of each item agree with the document when it is laid there as a whole."""
        sizes = self.sizes[items]
        counts = [np.empty(0, dtype=np.int64)]
        for part in np.array_split(np.arange(len(items)), 1 + int(sizes.sum() >> 20)):
            if len(part):
                size = sizes[part]
                own = self.flat[stretches(self.starts[items[part]], size)]
                equal = own == words_at(ids, stretches(offsets[part], size))
                counts.append(np.add.reduceat(equal, np.cumsum(size) - size, dtype=np.int64))
        return np.concatenate(counts)


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one stretch after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def words_at(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The document's words at ``places``; -1 before its begin and after its end."""
    inside = (places >= 0) & (places < len(ids))
    return np.where(inside, ids[np.where(inside, places, 0)], -1)


def words(text: str) -> list[str]:
    """The words of a text without case and punctuation; single characters in scripts without spaces."""
    pattern = WORD if text.isascii() or not ANY_SPACELESS.search(text) else WORD_OR_CHARACTER
    return pattern.findall(text.lower())


def agreeing_anywhere(ids: np.ndarray, item: np.ndarray, offsets: np.ndarray) -> int:
    """How many words of an item agree at one of the ``offsets`` at least; no way to shift its parts has more."""
    agree = np.zeros(len(item), dtype=bool)
    for part in np.array_split(offsets, 1 + len(offsets) * len(item) // (1 << 20)):
        agree |= (words_at(ids, part[:, None] + np.arange(len(item))) == item).any(axis=0)
    return int(agree.sum())


def shifted(ids: np.ndarray, item: np.ndarray, offsets: np.ndarray) -> tuple[int, int]:
    """Agreeing words of an item whose parts may lie at different ``offsets`` (sorted), and the place of the first."""
    costs = np.minimum(1 + np.diff(offsets), JUMP)
    score = np.zeros(len(offsets), dtype=np.int64)
    count, first = score.copy(), np.full(len(offsets), -1)
    for place, word in enumerate(item):
        best = int(np.argmax(score))
        value, source = score.copy(), np.arange(len(offsets))
        for to, gain, origin in (
            (slice(None), score[best] - JUMP, np.full(len(offsets), best)),
            (slice(1, None), score[:-1] - costs, np.arange(len(offsets) - 1)),
            (slice(None, -1), score[1:] - costs, np.arange(1, len(offsets))),
        ):
            source[to] = np.where(gain > value[to], origin, source[to])
            value[to] = np.maximum(value[to], gain)
        equal = words_at(ids, offsets + place) == word
        score, count, first = value + equal, count[source] + equal, first[source]
        first = np.where((first < 0) & equal, offsets + place, first)
    best = int(np.argmax(score))
    return int(count[best]), int(first[best])


def overlaps(text: str, index: SeedIndex, min_words: int, min_coverage: float) -> list[tuple]:
    """Verified overlaps of one document with the items of an index."""
    ids = np.fromiter(map(index.vocabulary.get, words(text), repeat(0)), dtype=np.int64)
    items, offsets = index.hits(ids)
    counts = index.agreeing(ids, items, offsets)
    out = []
    if not len(items):
        return out
    borders = np.flatnonzero(np.diff(items, prepend=-1, append=-1))
    sizes = index.sizes[items[borders[:-1]]]
    enough = np.maximum(np.minimum(min_words, sizes), min_coverage * sizes)
    # Most items that only share common words are far from enough at all places together.
    for near in np.flatnonzero(np.add.reduceat(counts, borders[:-1]) >= enough):
        begin, end, needed = borders[near], borders[near + 1], enough[near]
        item, places, agree = int(items[begin]), offsets[begin:end], counts[begin:end]
        own, size = index.words[item], int(index.sizes[item])
        best = int(np.argmax(agree))
        n, at = int(agree[best]), int(places[best])
        first = at + int(np.argmax(words_at(ids, at + np.arange(size)) == own))
        # Inserted or dropped words shift the rest of a passage, so neighbouring places count together.
        if n < size and len(places) > 1:
            windows = np.unique(places // (2 * size))
            windows = np.concatenate([windows - 1, windows])
            ends = np.searchsorted(places, 2 * size * np.stack([windows, windows + 2]))
            for low, high in sorted(set(zip(*ends.tolist()))):
                wanted = max(needed, n + 1)
                if agree[low:high].sum() >= wanted and agreeing_anywhere(ids, own, places[low:high]) >= wanted:
                    n, first = max((n, first), shifted(ids, own, places[low:high]), key=lambda found: found[0])
        if n >= needed:
            out.append((index.ids[item], first, n, size, n / size))
    return out


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 8,
    min_coverage: float = 0.5,
    masks: tuple[str, ...] = MASKS,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """(id, item_id, first_word, matched_words, item_words, coverage) of every benchmark passage in a document.

    An overlap is reported when at least ``min_words`` words and the share
    ``min_coverage`` of an item's words agree in place, replaced, inserted and
    dropped words allowed for. ``first_word`` counts the document's words from 0.
    Words are compared without case and punctuation; in scripts without spaces
    each character is a word. Items of fewer than ``min_words`` words are reported
    where all of their words stand in a row.

    The benchmark is sent to the tasks in blocks of at most about
    ``block_bytes`` of text, one pass over the documents for each, so its size
    sets no limit and the documents are never shuffled. Chance hits grow with
    the benchmark; ``masks`` with more marked words have fewer, but then miss
    passages with many replaced words. Items without
    words or an id are ignored, documents without text match nothing,
    and repeated rows are each reported. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    items = benchmark.select(
        F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("passage")
    ).where("item is not null and passage is not null").distinct()
    size = items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, {OVERLAP}"

    def compare(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item", "passage"), F.lit(blocks)) == block).orderBy("item", "passage")
        shared = spark.sparkContext.broadcast([tuple(r) for r in own.toLocalIterator()])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = SeedIndex(shared.value, masks, min_words)
            for batch in batches:
                found = [
                    (doc, *overlap)
                    for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text"))
                    for overlap in overlaps(text.as_py(), index, min_words, min_coverage)
                ]
                if found:
                    types = [batch.schema.field("doc").type, pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, type=t) for x, t in zip(zip(*found), types)],
                        names=["doc", "item_id", "first_word", "matched_words", "item_words", "coverage"],
                    )

        return texts.mapInArrow(scan, schema)

    result = compare(0)
    for block in range(1, blocks):
        result = result.union(compare(block))
    return result.withColumnRenamed("doc", id_col)


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; documents without an id stay.

    Rows that share an id but not their text are judged each by itself.
    """
    document = F.struct(F.col(id_col).alias("leaked_id"), F.xxhash64(text_col).alias("leaked_text")).alias("document")
    found = (
        benchmark_overlaps(docs.select(document, text_col), benchmark, id_col="document", text_col=text_col, **options)
        .select("document.*")
        .distinct()
    )
    same = (docs[id_col] == found["leaked_id"]) & (F.xxhash64(docs[text_col]) == found["leaked_text"])
    return docs.join(found, same, "left_anti")
