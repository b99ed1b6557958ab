"""String cleaning for hub names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_outer_whitespace(col: Column) -> Column:
    """Remove Unicode white space from both ends; case and inner text stay.

    Spark's one-argument ``trim`` only removes ASCII spaces, so the full set is
    passed explicitly. An all-white-space value becomes the empty string, and
    null stays null.
    """
    return F.trim(col.cast("string"), F.lit(UNICODE_WHITESPACE))


def has_outer_whitespace(col: Column) -> Column:
    """True when a non-null value would change under :func:`strip_outer_whitespace`."""
    return col.isNotNull() & (strip_outer_whitespace(col) != col)
