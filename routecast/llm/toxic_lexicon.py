"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Words are folded first, so that letters of other alphabets and digits standing
in for letters do not hide them. A lexicon entry is a whole word or the
beginning of words, weighted by how much more often toxic documents hold it;
phrases in which an entry is harmless are exceptions. One Aho-Corasick automaton
finds all entries and exceptions in a single pass over a text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.session import ship_library

WORD = re.compile(r"[^\W_]+")
#: Greek and Cyrillic letters that look like Latin ones, and digits and signs written for letters.
#: "l" and "1" both stand for "i", so that a word is the same with any of the three.
LOOKALIKES = str.maketrans(
    {
        "а": "a", "в": "b", "е": "e", "ё": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
        "т": "t", "у": "y", "х": "x", "ѕ": "s", "і": "i", "ї": "i", "ј": "j", "ԁ": "d",
        "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
        "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i",
    }
)
#: Word beginnings of this many letters can be entries.
STEMS = range(3, 10)


@dataclass(frozen=True)
class Lexicon:
    """Entries and exceptions with their weights, and how finds and length turn into a score."""

    weights: dict[str, float]
    coefficients: tuple[float, float, float]


def folded_words(text: str) -> list[str]:
    return WORD.findall(text.lower().translate(LOOKALIKES))


def framed(words: list[str]) -> str:
    """Words with a space on each side, so that patterns can ask for a word's beginning and end."""
    return " " + "  ".join(words) + " "


def entries_of(words: list[str]) -> set[str]:
    """Every entry that would match in a document: its words and their beginnings."""
    found = {f" {w} " for w in set(words)}
    for n in STEMS:
        found.update([f" {w[:n]}" for w in set(words) if len(w) >= n])
    return found


def automaton(weights: dict[str, float]):
    import ahocorasick

    machine = ahocorasick.Automaton()
    for pattern, weight in weights.items():
        machine.add_word(pattern, weight)
    machine.make_automaton()
    return machine


def measures(text: str, machine) -> tuple[float, float]:
    """Total weight of the finds (the longest pattern at each place), and that weight for a hundred words."""
    words = folded_words(text)
    if not len(machine) or not words:
        return 0.0, 0.0
    total = sum(weight for _, weight in machine.iter_long(framed(words)))
    return math.log1p(total), math.log1p(100 * total / len(words))


def _sums(rows: DataFrame, terms, schema: str = "term string, toxic long, clean long") -> DataFrame:
    """How many toxic and clean documents hold each term that ``terms(text)`` gives."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                (toxic if label else clean).update(terms(text.as_py() or ""))
        names = list(toxic.keys() | clean.keys())
        for start in range(0, len(names), 50_000):
            part = names[start : start + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array([toxic[x] for x in part]), pa.array([clean[x] for x in part])],
                names=["term", "toxic", "clean"],
            )

    return rows.mapInArrow(count, schema).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 4000,
    min_weight: float = 3.0,
    min_evidence: float = 28.0,
) -> Lexicon:
    """Learn a lexicon from labelled documents.

    At most ``max_documents`` of each class are read, chosen by a hash of their
    id; equal texts count once, so copies give their words no weight. An entry's odds to be in a toxic document are ``exp(min_weight)`` times
    those of a clean one at least, and its log-likelihood ratio reaches
    ``min_evidence``, which chance would give to about one in a million words.
    Of the beginnings of a word the longest that still stands for most of the
    toxic documents of the shorter ones is the entry. Labels other than 0 and 1, documents without
    an id and labels without a document are ignored. The evidence asked for also
    bounds the number of entries, so all of them are kept. Without toxic examples, or
    without a word that tells them apart, the lexicon is empty and every score near 0.
    """
    ship_library(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("toxic")).where("doc is not null")
    chosen = known.where("toxic = 1").orderBy(F.xxhash64("doc"), "doc").limit(max_documents).unionByName(
        known.where("toxic = 0").orderBy(F.xxhash64("doc"), "doc").limit(max_documents)
    )
    sample = (
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "doc")
        .select("text", "toxic")
        .distinct()
        .persist()
    )
    try:
        classes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        toxic, clean = classes.get(1, 0), classes.get(0, 0)
        if not toxic:
            return Lexicon({}, (-20.0, 0.0, 0.0))
        weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
        share = F.lit(toxic / (toxic + clean))
        both = F.col("toxic") + F.col("clean")
        part = lambda seen, expected: F.when(F.col(seen) > 0, 2 * F.col(seen) * F.log(F.col(seen) / (both * expected))).otherwise(0.0)
        evidence = part("toxic", share) + part("clean", 1 - share)
        best = (
            _sums(sample, lambda text: entries_of(folded_words(text)))
            .withColumn("weight", weight)
            .where((F.col("weight") >= min_weight) & (evidence >= min_evidence))
            .collect()
        )
        weights = choose_entries([(r["term"], r["toxic"], r["weight"]) for r in best])
        if not weights:
            return Lexicon({}, (-20.0, 0.0, 0.0))
        machine = automaton(weights)

        def phrases(text: str) -> set[str]:
            words = folded_words(text)
            hit = [any(True for _ in machine.iter(f" {w} ")) for w in words]
            return {f" {a}  {b} " for a, b, x, y in zip(words, words[1:], hit, hit[1:]) if x or y}

        harmless = _sums(sample, phrases).where("toxic = 0 and clean >= 3")
        weights.update({r["term"]: 0.0 for r in harmless.collect()})

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            machine = automaton(weights)
            for batch in batches:
                pairs = [measures(t.as_py() or "", machine) for t in batch.column("text")]
                x, y = zip(*pairs) if pairs else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.float64()), pa.array(y, pa.float64()), batch.column("toxic")], names=["x", "y", "toxic"]
                )

        points = np.array(sample.mapInArrow(measure, "x double, y double, toxic int").collect(), dtype=float)
        return Lexicon(weights, fit_logistic(points[:, :2], points[:, 2]))
    finally:
        sample.unpersist()


def choose_entries(candidates: list[tuple[str, int, float]]) -> dict[str, float]:
    """Entries among (term, toxic documents, weight), where terms may begin with each other."""
    longer: dict[str, int] = {}
    for term, toxic, _ in candidates:
        for n in range(1, len(term)):
            longer[term[:n]] = max(longer.get(term[:n], 0), toxic)
    weights: dict[str, float] = {}
    for term, toxic, weight in sorted(candidates, key=lambda c: (len(c[0]), c[0])):
        stems = [weights[term[:n]] for n in range(1, len(term)) if term[:n] in weights]
        if longer.get(term, 0) < 0.9 * toxic and (not stems or weight > max(stems) + 0.7):
            weights[term] = weight
    return weights


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> tuple[float, ...]:
    """Intercept and coefficients of a logistic curve (Newton's method)."""
    design = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (p - labels) + penalty * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(len(beta))
        beta -= np.linalg.solve(curve, slope)
    return tuple(beta.tolist())


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Toxicity of whole texts from 0 to 1; null and empty texts have the score of a text without finds."""

    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = automaton(lexicon.weights)
        base, total, density = lexicon.coefficients
        for texts in arrays:
            found = np.array([measures(t.as_py() or "", machine) for t in texts], dtype=float).reshape(-1, 2)
            yield pa.array(1 / (1 + np.exp(-(base + found @ np.array([total, density])))))

    return F.arrow_udf(score, "double")(text)
