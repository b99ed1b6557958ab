"""Reading and cleaning raw demand history.

The raw history is any table whose first four columns are, by position, the
origin hub, the destination hub, the ship date and the demand, or one whose
headers for these four are given. Other columns are ignored. Cleaning follows one set of rules everywhere in the library:

* hubs are cast to text and stripped of outer Unicode white space; case and
  inner text are kept, so an upper-cased name or a hub code is its own hub;
* rows with a missing hub are dropped;
* the day is the calendar date of the ship date (time of day dropped), null
  when the ship date is missing; such rows still create their route;
* demand is read as a plain dotted decimal; unreadable or missing values count
  0 and negative values (returns, corrections) are kept;
* repeated rows all count.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from routecast.columns import DAY, DEMAND, DESTINATION, HISTORY_COLUMNS, ORIGIN
from routecast.functions.numbers import parse_demand
from routecast.functions.text import strip_outer_whitespace
from routecast.sources.storage import CSV_NULL

#: Session setting: a JSON list of the headers of origin, destination, date and demand,
#: for exports whose first four columns are others.
HEADERS_SETTING = "routecast.history.headers"


def bound_first(raw: DataFrame) -> DataFrame:
    """A raw history with the columns that the session's headers name in front; unchanged without that setting."""
    setting = raw.sparkSession.conf.get(HEADERS_SETTING, None)
    if not setting:
        return raw
    headers = json.loads(setting)
    missing = [h for h in headers if h not in raw.columns]
    if missing or len(headers) != len(HISTORY_COLUMNS):
        raise ValueError(f"{HEADERS_SETTING} has to name one column for each of {HISTORY_COLUMNS}; not found: {missing}")
    return raw.select(*[f"`{name}`" for name in (*headers, *[c for c in raw.columns if c not in headers])])


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a table from ``path`` in any Spark format (Parquet by default).

    CSV is read with a header and without schema inference, so every column
    arrives as text and is typed by :func:`clean_history`; ``\\N`` marks a
    null, so an empty field stays an empty text.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("nullValue", CSV_NULL)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def bind_columns(
    raw: DataFrame,
    names: Sequence[str] = HISTORY_COLUMNS,
    headers: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Give the first four columns, or those under ``headers``, the history names; others go unless in ``keep``."""
    if headers is not None:
        missing = [h for h in headers if h not in raw.columns]
        if missing or len(headers) != len(names):
            raise ValueError(f"demand history needs one header for each of {names}; not found: {missing}")
        return raw.select([raw[f"`{h}`"].alias(name) for h, name in zip(headers, names)] + [raw[k] for k in keep])
    if len(raw.columns) < len(names):
        raise ValueError(
            f"demand history needs at least {len(names)} columns "
            f"(origin, destination, date, demand), got {len(raw.columns)}: {raw.columns}"
        )
    return raw.select([raw[raw.columns[i]].alias(name) for i, name in enumerate(names)] + [raw[k] for k in keep])


def _day_column(df: DataFrame, fmt: str | None):
    dtype = df.schema[DAY].dataType
    col = F.col(DAY)
    if isinstance(dtype, DateType):
        return col
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(col)
    if isinstance(dtype, StringType):
        # Malformed text raises under ANSI mode rather than silently vanishing.
        return F.to_date(col, fmt) if fmt else F.to_date(col)
    return F.to_date(col.cast("string"), fmt) if fmt else F.to_date(col.cast("string"))


def clean_history(
    raw: DataFrame,
    date_format: str | None = None,
    headers: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bind, type and clean raw history into (origin, destination, day, demand) and the columns to ``keep``."""
    # Dropping missing hubs on the raw columns lets the scan push the test down.
    bound = bind_columns(raw, headers=headers, keep=keep).where(F.col(ORIGIN).isNotNull() & F.col(DESTINATION).isNotNull())
    demand_type = bound.schema[DEMAND].dataType
    return bound.select(
        strip_outer_whitespace(F.col(ORIGIN)).alias(ORIGIN),
        strip_outer_whitespace(F.col(DESTINATION)).alias(DESTINATION),
        _day_column(bound, date_format).alias(DAY),
        parse_demand(F.col(DEMAND), demand_type).alias(DEMAND),
        *keep,
    )


def load_history(
    spark: SparkSession, path: str, fmt: str = "parquet", headers: Sequence[str] | None = None, **options
) -> DataFrame:
    """Read and clean a demand history table, bound by position or by ``headers``."""
    return clean_history(read_table(spark, path, fmt, **options), headers=headers)
