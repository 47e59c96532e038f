"""Text helpers: Unicode-aware stripping and column-name standardization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true (29 in total):
# tab, line feed, vertical tab, form feed, carriage return, U+001C to U+001F,
# space, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.  Spark's trim() removes only the space character.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; '' stays '', null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def standard_name(name: str) -> str:
    """Lower-case, strip surrounding whitespace, then turn each space into '_'."""
    return name.lower().strip().replace(" ", "_")
