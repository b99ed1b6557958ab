"""Secrets in texts, with weak finds reported only beside the parts that complete a credential.

A key id, a password or a long hex string is telling by itself. A user name, an
endpoint or a bare random string is not: it only matters where the other parts
of a login stand near. A weak part is reported when its complement starts within
a given distance, wherever in the text they stand; it is looked up in the sorted
places of the other parts, so long logs take time in proportion to their length.
Everything here is Spark SQL on single rows, so texts are neither shuffled nor
sent to Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of the kinds of finds, in the order in which finds at one place are listed.
KINDS = ("assign", "access", "hex", "login", "value", "endpoint")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_ID = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
LOGIN = r"""(?i)\b(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}"""
#: 32 or more letters and digits in one run, with a capital, a small letter and a digit among them.
VALUE = (
    r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}"
)
ENDPOINT = r"""(?i)\b(?:[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]{2,5})?)"""
PLACES = "array<int>"
#: Values that a running sum joins at a time, and characters of the pieces that masking reads.
RUNNING_BLOCK = 256
PIECE = 256


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of numbers, all values up to it joined, as in a running sum.

    An array that grows by one value is copied, so the values are joined in
    blocks first, and then each block with the total of those before it.
    """
    def grown(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array().cast(PLACES),
            lambda done, x: F.concat(done, F.array(F.coalesce(join(F.get(done, F.size(done) - 1), x), x))),
        )

    def with_earlier(blocks: Column) -> Column:
        totals = grown(F.transform(blocks, lambda block: F.get(block, F.size(block) - 1)))
        return _named(
            totals,
            lambda totals: F.flatten(
                F.transform(
                    blocks,
                    lambda block, place: _named(
                        F.get(totals, place - 1),
                        lambda total: F.transform(block, lambda x: F.coalesce(join(total, x), x)),
                    ),
                )
            ),
        )

    block_starts = lambda values: F.sequence(F.lit(1), F.size(values), F.lit(RUNNING_BLOCK))
    joined = _named(
        values,
        lambda values: _named(
            F.transform(block_starts(values), lambda start: grown(F.slice(values, start, F.lit(RUNNING_BLOCK)))),
            with_earlier,
        ),
    )
    return F.when(F.size(values) > 0, joined).otherwise(F.array().cast(PLACES))


def _starts(text: Column, pattern: str, matches: Column) -> Column:
    """Where the matches of a pattern start, in code points.

    The stretches of text between the matches give the places: a match ends
    after all stretches and matches up to it.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    lengths = F.transform(matches, F.length)
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(matches)), lengths, lambda gap, size: gap + size)
    ends = _running(steps, lambda a, b: a + b)
    return F.when(F.size(matches) > 0, F.zip_with(ends, lengths, lambda end, size: end - size)).otherwise(
        F.array().cast(PLACES)
    )


def _spans(kind: str, keep=None) -> Column:
    """Spans of one kind from its columns of matches and starts."""
    spans = F.zip_with(
        F.col(f"{kind}_starts"),
        F.col(f"{kind}_found"),
        lambda start, match: F.when(
            F.lit(True) if keep is None else keep(match),
            F.struct(
                start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(match)).alias("end")
            ),
        ),
    )
    return F.filter(spans, lambda span: span.isNotNull())


def _any_between(starts: Column, low: Column, high: Column) -> Column:
    """Whether one of the sorted ``starts`` lies from ``low`` to ``high``, by halving."""
    below = F.aggregate(
        F.array(*[F.lit(2**k) for k in range(29, -1, -1)]),
        F.lit(0),
        lambda below, step: F.when(F.get(starts, below + step - 1) < low, below + step).otherwise(below),
    )
    return F.coalesce(F.get(starts, below) <= high, F.lit(False))


def _beside(spans: Column, others: Column, scope: int) -> Column:
    """The spans that start at most ``scope`` characters from one of the other starts."""
    return _named(
        others,
        lambda others: F.filter(spans, lambda span: _any_between(others, span.start - scope, span.start + scope)),
    )


def _leading(starts: Column, others: Column, scope: int) -> Column:
    """The starts that one of ``others`` follows within ``scope`` characters."""
    return _named(others, lambda others: F.filter(starts, lambda start: _any_between(others, start, start + scope)))


def _beside_both(spans: Column, identifiers: Column, secrets: Column, scope: int) -> Column:
    """The spans that lie with an identifier and a secret in one stretch of ``scope`` characters.

    Such a stretch begins with the span, or with an identifier or a secret that the other one follows.
    """
    leads = F.array_sort(F.concat(_leading(identifiers, secrets, scope), _leading(secrets, identifiers, scope)))
    known = F.struct(identifiers.alias("identifiers"), secrets.alias("secrets"), leads.alias("leads"))

    def together(known: Column) -> Column:
        return F.filter(
            spans,
            lambda span: _any_between(known.leads, span.start - scope, span.start)
            | (
                _any_between(known.identifiers, span.start, span.start + scope)
                & _any_between(known.secrets, span.start, span.start + scope)
            ),
        )

    return F.when(F.size(spans) > 0, _named(known, together)).otherwise(spans)


def find_secrets(docs: DataFrame, text_col: str = "text", scope_chars: int = 400) -> DataFrame:
    """(row, text, base, spans): every input row as a struct, its text, and the secrets found in it.

    ``spans`` is an array of (start, kind, end) by start, in code points with
    the end exclusive and ``kind`` a place in :data:`KINDS`. ``base`` holds
    those that count by themselves: assignments of a secret with a value of six
    or more characters, access key ids and long hex strings. The others are
    weak and reported only if they start within ``scope_chars`` of their complement:

    * a login name where a secret stands near,
    * a bare random value where an access key id or a login stands near,
    * an endpoint where an identifier and a secret start with it within ``scope_chars``.

    A null text counts as empty and has no finds; repeated rows are searched
    each; other columns are kept inside ``row``.
    """
    found = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    everything = {"assign": ASSIGNMENT, "access": ACCESS_ID, "hex": HEX_STRING, "login": LOGIN}
    every_match = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    found = found.select("*", *[every_match(p).alias(f"{k}_found") for k, p in everything.items()])
    found = found.select(
        "*", *[_starts(F.col("text"), p, F.col(f"{k}_found")).alias(f"{k}_starts") for k, p in everything.items()]
    )
    long_enough = lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 6
    found = found.select(
        "row", "text",
        _spans("assign", long_enough).alias("assign"),
        *[_spans(kind).alias(kind) for kind in ("access", "hex", "login")],
    )
    found = found.select(
        "*", F.concat("assign", "access", "hex").alias("strong"), F.concat("access", "login").alias("identifiers")
    )
    # Texts that hold no complement at all are not searched for weak parts; a random value is a secret too.
    for kind, pattern, near in (
        ("value", VALUE, F.size("identifiers") > 0),
        ("endpoint", ENDPOINT, (F.size("identifiers") > 0) & (F.size(F.concat("assign", "hex", "value")) > 0)),
    ):
        found = found.select("*", F.when(near, every_match(pattern)).otherwise(F.array().cast("array<string>")).alias(f"{kind}_found"))
        found = found.select("*", _starts(F.col("text"), pattern, F.col(f"{kind}_found")).alias(f"{kind}_starts"))
        found = found.select("*", _spans(kind).alias(kind))
    starts = lambda *kinds: F.array_sort(F.transform(F.concat(*kinds), lambda span: span.start))
    found = found.select(
        "*", starts("identifiers").alias("identifier_starts"), starts("assign", "hex", "value").alias("secret_starts")
    )
    identifiers, secrets = F.col("identifier_starts"), F.col("secret_starts")
    weak = F.concat(
        _beside(F.col("login"), secrets, scope_chars),
        _beside(F.col("value"), identifiers, scope_chars),
        _beside_both(F.col("endpoint"), identifiers, secrets, scope_chars),
    )
    return found.select(
        "row", "text", F.array_sort("strong").alias("base"), F.array_sort(F.concat("strong", weak)).alias("spans")
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ","
    )


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each stretch covered by spans (sorted by start) replaced by ``mask``.

    What stays is read from short pieces of the text, since a place in a long
    string is only found by counting from its beginning.
    """
    covered = _running(F.transform(spans, lambda span: span.end), F.greatest)

    def between(known: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
            held = F.array_join(F.slice(known.pieces, first + 1, last - first + 1), "")
            return F.substring(held, start - first * PIECE + 1, end - start)

        def before(span: Column, place: Column) -> Column:
            done = F.coalesce(F.get(known.covered, place - 1), F.lit(0))
            return F.when(span.start >= done, F.concat(cut(done, span.start), F.lit(mask))).otherwise("")

        rest = cut(F.get(known.covered, F.size(known.covered) - 1), known.length)
        return F.concat(F.array_join(F.transform(spans, before), ""), rest)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    known = F.struct(pieces.alias("pieces"), covered.alias("covered"), F.length(text).alias("length"))
    return F.when(F.size(spans) > 0, _named(known, between)).otherwise(text)


def without_secrets(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every secret in its texts masked; null texts stay null."""
    found = find_secrets(docs, text_col, **options)
    clean = F.when(F.col("row")[text_col].isNotNull(), masked(F.col("text"), F.col("spans")))
    return found.select(
        *[(clean if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns]
    )
