"""Numeric parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# A plain decimal number: optional sign, digits, optional dot with digits.
# Decimal commas, exponents, NaN, infinity and surrounding blanks do not match;
# the pattern ends at \z because "$" would also accept a trailing line break.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_plain_decimal(col: Column) -> Column:
    """True for a non-null string holding a plain dotted decimal number."""
    return col.isNotNull() & col.rlike(PLAIN_DECIMAL)


def parse_demand(col: Column, source_type: DataType = StringType()) -> Column:
    """Demand as a double: unreadable or missing values count 0, negatives stay.

    Text is read only when it is a plain dotted decimal number; anything else
    (null, empty, junk words, decimal commas, "NaN") gives 0. Numeric input is
    cast directly, with null and NaN giving 0.
    """
    if isinstance(source_type, NumericType):
        value = col.cast("double")
        return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))
    text = col.cast("string")
    return F.when(is_plain_decimal(text), text.cast("double")).otherwise(F.lit(0.0))


def round_half_up(col: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with ties away from zero for non-negatives.

    Computed as floor(x * 10^d + 0.5) / 10^d on doubles, which gives the same
    answer in any engine that follows IEEE arithmetic.
    """
    scale = float(10**digits)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
