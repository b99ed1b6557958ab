"""Hubs meant by misspelt texts, and a history repaired with them.

A name at most two letters away from a text still holds one third of itself
unchanged, at most two places away. Thirds of names and pieces of texts are
therefore joined, and only the pairs that meet are measured letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.functions.numbers import is_plain_decimal
from routecast.functions.text import UNICODE_WHITESPACE, strip_outer_whitespace
from routecast.operators.quality import RECORD_KEY, hub_lookup, one_row_per_record

MAX_DISTANCE = 2
#: A number written with a comma in place of the dot.
COMMA_DECIMAL = r"^[+-]?([0-9]+,[0-9]*|,[0-9]+)\z"

_THIRD = "{p} * {size} div 3"
_LENGTH = "({p} + 1) * {size} div 3 - {p} * {size} div 3"


def plain_name(text: Column) -> Column:
    """Lower case, one letter for dotted and dotless i, and one space for each run of white space."""
    spaced = F.regexp_replace(text, f"[{UNICODE_WHITESPACE}]+", " ")
    return F.lower(F.translate(spaced, "Iİı", "iii"))


def _thirds() -> Column:
    """The three parts of ``name``, each with the name's length and the number of the part."""
    part = f"substr(name, {_THIRD.format(p='p', size='length(name)')} + 1, {_LENGTH.format(p='p', size='length(name)')})"
    return F.expr(f"transform(sequence(0, {MAX_DISTANCE}), p -> struct(length(name) as size, p as part, {part} as piece))")


def _pieces() -> Column:
    """The pieces of ``name`` that could be a third of a name at most ``MAX_DISTANCE`` letters away."""
    start = f"{_THIRD.format(p='p', size='size')} + shift"
    piece = f"substr(name, cast({start} + 1 as int), cast({_LENGTH.format(p='p', size='size')} as int))"
    shifts = f"filter(sequence(-{MAX_DISTANCE}, {MAX_DISTANCE}), shift -> {start} >= 0)"
    sizes = f"sequence(greatest(length(name) - {MAX_DISTANCE}, 0), length(name) + {MAX_DISTANCE})"
    each = f"transform({shifts}, shift -> struct(size, p as part, {piece} as piece))"
    return F.expr(
        f"array_distinct(flatten(transform({sizes}, size -> flatten(transform(sequence(0, {MAX_DISTANCE}), p -> {each})))))"
    )


def hub_name_suggestions(texts: DataFrame, hubs: DataFrame) -> DataFrame:
    """The hub that each ``hub_text`` means, if one hub is nearer than all others and near enough.

    Names may differ by two inserted, deleted or replaced letters; a code has
    to agree. status is clear for one nearest hub, unclear for several (their
    number is in candidates) and none without any.
    """
    named = texts.select("hub_text", plain_name(F.col("hub_text")).alias("name"))
    masters = hubs.select("hub_id", plain_name(F.col("hub_name")).alias("name"), plain_name(F.col("hub_code")).alias("code"))
    pieces = named.select("hub_text", F.col("name").alias("text_name"), F.inline(_pieces()))
    thirds = masters.select("hub_id", "name", F.inline(_thirds()))
    near = (
        pieces.join(thirds, ["size", "part", "piece"])
        .select("hub_text", "hub_id", F.levenshtein("text_name", "name").alias("distance"))
        .where(F.col("distance") <= MAX_DISTANCE)
    )
    coded = named.join(masters, named["name"] == masters["code"]).select("hub_text", "hub_id", F.lit(0).alias("distance"))
    by_hub = near.union(coded).groupBy("hub_text", "hub_id").agg(F.min("distance").alias("distance"))
    # The nearest hubs of a text: the smallest distance with the hubs that have it.
    nearest = by_hub.groupBy("hub_text", "distance").agg(F.count(F.lit(1)).alias("candidates"), F.min("hub_id").alias("hub_id"))
    best = nearest.groupBy("hub_text").agg(F.min(F.struct("distance", "candidates", "hub_id")).alias("best"))
    count = F.coalesce("best.candidates", F.lit(0).cast("long"))
    return texts.select("hub_text").join(best, "hub_text", "left").select(
        "hub_text",
        F.when(count == 0, "none").when(count == 1, "clear").otherwise("unclear").alias("status"),
        F.when(count == 1, F.col("best.hub_id")).alias("hub_id"),
        F.col("best.distance").alias("distance"), count.alias("candidates"),
    )


def repaired_history(raw: DataFrame, hubs: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Every exported record once, with the ids of its hubs, its day and its demand as far as they can be read.

    status is sound, repaired (a hub was suggested or a decimal comma read) or
    open (something is still missing).
    """
    records = one_row_per_record(raw.select(*raw.columns[:4], RECORD_KEY))
    origin, destination, day, demand = (F.col(f"`{name}`") for name in records.columns[:4])
    text = demand.cast("string")
    comma = F.coalesce(text.rlike(COMMA_DECIMAL), F.lit(False))
    number = F.when(is_plain_decimal(text), text.cast("double")).when(comma, F.replace(text, F.lit(","), F.lit(".")).cast("double"))
    read = records.select(
        RECORD_KEY, strip_outer_whitespace(origin).alias("origin"), strip_outer_whitespace(destination).alias("destination"),
        F.to_date(day).alias("day"), number.alias("demand"), comma.alias("comma"),
    )
    known = hub_lookup(hubs).select("hub_text", "hub_id", F.lit(False).alias("guess")).union(
        suggestions.where("status = 'clear'").select("hub_text", "hub_id", F.lit(True))
    )
    for side in ("origin", "destination"):
        named = known.select(F.col("hub_text").alias(side), F.col("hub_id").alias(f"{side}_id"), F.col("guess").alias(f"{side}_guess"))
        read = read.join(named, side, "left")
    missing = F.greatest(*[F.col(name).isNull() for name in ("origin_id", "destination_id", "day", "demand")])
    repaired = F.col("comma") | F.col("origin_guess") | F.col("destination_guess")
    status = F.when(missing, "open").when(repaired, "repaired").otherwise("sound")
    return read.select(RECORD_KEY, "origin_id", "destination_id", "day", "demand", status.alias("status"))
