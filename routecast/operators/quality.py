"""Data-quality checks on raw demand history and its hub names.

These work on the raw export (before cleaning) whose first four columns are,
by position, origin hub, destination hub, ship date and demand text, and
which carries a record key column. Rows with the same record key are copies
of one exported record, so counting and de-duplicating by the key is the same
as doing it over whole rows, at a fraction of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.functions.numbers import is_plain_decimal
from routecast.functions.text import has_outer_whitespace, strip_outer_whitespace

RECORD_KEY = "record_id"


def _raw_columns(raw: DataFrame) -> tuple[Column, Column, Column, Column]:
    if len(raw.columns) < 4:
        raise ValueError(f"demand history needs at least 4 columns, got {len(raw.columns)}")
    return tuple(raw[raw.columns[i]] for i in range(4))


def _count_if(flag: Column, name: str) -> Column:
    return F.sum(F.when(flag, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(name)


def _bad_demand(demand: Column) -> Column:
    """Null demand, or text that is not a plain dotted decimal (counted as 0)."""
    text = demand.cast("string")
    return text.isNull() | ~is_plain_decimal(text)


def quality_counts(raw: DataFrame, record_key: str | None = RECORD_KEY) -> DataFrame:
    """One row of defect counts over the raw rows; a row may count several times.

    repeated_rows is the number of rows minus the number of distinct rows. With
    a record key, distinct rows are distinct keys; without one, whole rows are
    compared.
    """
    origin, destination, ship_date, demand = _raw_columns(raw)
    text = demand.cast("string")
    readable = is_plain_decimal(text)
    counts = raw.agg(
        F.count(F.lit(1)).alias("input_rows"),
        _count_if(origin.isNull() | destination.isNull(), "missing_hub_rows"),
        _count_if(has_outer_whitespace(origin) | has_outer_whitespace(destination), "padded_hub_rows"),
        _count_if(ship_date.isNull(), "missing_day_rows"),
        _count_if(text.isNull(), "null_demand_rows"),
        _count_if(text.isNotNull() & ~readable, "unreadable_demand_rows"),
        _count_if(readable & (text.cast("double") < 0), "negative_demand_rows"),
    )
    distinct_rows = (raw.select(record_key) if record_key else raw).distinct().agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    return counts.crossJoin(distinct_rows).select(
        "input_rows",
        "missing_hub_rows",
        "padded_hub_rows",
        "missing_day_rows",
        "null_demand_rows",
        "unreadable_demand_rows",
        "negative_demand_rows",
        (F.col("input_rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def defect_reason(raw: DataFrame) -> Column:
    """Why a raw row would be dropped or silently zeroed, or null when it is clean.

    The first that applies: missing_hub, missing_day, bad_demand. Negative
    demand and hub padding are not defects.
    """
    origin, destination, ship_date, demand = _raw_columns(raw)
    return (
        F.when(origin.isNull() | destination.isNull(), F.lit("missing_hub"))
        .when(ship_date.isNull(), F.lit("missing_day"))
        .when(_bad_demand(demand), F.lit("bad_demand"))
    )


def quarantine(raw: DataFrame, record_key: str = RECORD_KEY) -> DataFrame:
    """One row per defective record (copies collapse): (record_id, reason).

    Only defective rows reach the de-duplicating shuffle.
    """
    return (
        raw.select(F.col(record_key), defect_reason(raw).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates([record_key])
    )


def duplicate_records(raw: DataFrame, record_key: str = RECORD_KEY) -> DataFrame:
    """Record keys that occur in more than one row, with their number of copies."""
    return (
        raw.groupBy(record_key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def one_row_per_record(raw: DataFrame, record_key: str = RECORD_KEY) -> DataFrame:
    """Keep one row of each exported record (copies are identical)."""
    return raw.dropDuplicates([record_key])


def hub_values(raw: DataFrame) -> DataFrame:
    """Every non-null raw hub value with a flag telling whether it is an origin."""
    origin, destination, _, _ = _raw_columns(raw)
    both = F.array(
        F.struct(origin.cast("string").alias("raw_text"), F.lit(1).alias("is_origin")),
        F.struct(destination.cast("string").alias("raw_text"), F.lit(0).alias("is_origin")),
    )
    return raw.select(F.inline(both)).where(F.col("raw_text").isNotNull())


def hub_lookup(hubs: DataFrame) -> DataFrame:
    """Text that names a hub, by official name or by code: (hub_text, hub_id).

    A text that names two hubs resolves to the smaller hub id.
    """
    names = hubs.select(F.col("hub_name").alias("hub_text"), "hub_id")
    codes = hubs.select(F.col("hub_code").alias("hub_text"), "hub_id")
    return names.unionByName(codes).where(F.col("hub_text").isNotNull()).groupBy("hub_text").agg(
        F.min("hub_id").alias("hub_id")
    )


def hub_name_variants(raw: DataFrame, hubs: DataFrame) -> DataFrame:
    """Each raw hub spelling with its cleaned text, master hub and number of uses.

    Values are counted first, so the join to the hub list sees one row per
    distinct spelling; adaptive execution broadcasts whichever side is small.
    """
    spellings = hub_values(raw).groupBy("raw_text").agg(F.count(F.lit(1)).alias("occurrences"))
    cleaned = spellings.withColumn("clean_text", strip_outer_whitespace(F.col("raw_text")))
    return cleaned.join(
        hub_lookup(hubs), cleaned["clean_text"] == F.col("hub_text"), "left"
    ).select("raw_text", "clean_text", "hub_id", "occurrences")


def unknown_hubs(raw: DataFrame, hubs: DataFrame) -> DataFrame:
    """Cleaned hub texts that name no hub of the master data, with their use counts."""
    values = hub_values(raw).select(
        strip_outer_whitespace(F.col("raw_text")).alias("hub_text"), "is_origin"
    )
    counted = values.groupBy("hub_text").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("is_origin").cast("bigint").alias("as_origin")
    )
    return counted.join(hub_lookup(hubs).select("hub_text"), "hub_text", "left_anti")
