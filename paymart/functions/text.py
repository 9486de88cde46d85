"""Column expressions for cleaning and reshaping text.

Every function returns a Spark ``Column`` built from built-in expressions, so the
work stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that count as white space when a value is cleaned: the same
# set as Python's ``str.isspace`` (tab, line feed, vertical tab, form feed,
# carriage return, the four information separators, space, next line, no-break
# space, ogham space mark, en quad through hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic
# space). Spark's ``trim`` removes only U+0020, so the set is spelled out.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Lower-case ASCII letters and the space, and what an identifier key turns them
# into: upper-case letters and an underscore. Other characters are kept.
ASCII_LOWER_AND_SPACE = "abcdefghijklmnopqrstuvwxyz "
ASCII_UPPER_AND_UNDERSCORE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ_"


def col_or_lit(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Strip white space from both ends; a blank value becomes NULL.

    Looking for 29 characters is slow, so a value that begins and ends with a visible ASCII
    character, as nearly all do, is taken as it is.
    """
    value = col_or_lit(c)
    ends = [(end >= F.lit("!")) & (end < F.lit("\x7f")) for end in (value, F.substring(value, -1, 1))]
    return F.when(ends[0] & ends[1], value).otherwise(F.nullif(F.btrim(value, F.lit(WHITESPACE)), F.lit("")))



def upper_ascii_underscored(c: str | Column) -> Column:
    """Upper-case ASCII letters and turn spaces into underscores.

    Non-ASCII letters keep their case, unlike ``upper``, which would turn
    ``é`` into ``É`` and ``ß`` into ``SS``.
    """
    return F.translate(col_or_lit(c), ASCII_LOWER_AND_SPACE, ASCII_UPPER_AND_UNDERSCORE)


def prefixed(prefix: str, c: str | Column) -> Column:
    """``prefix || c``; NULL when ``c`` is NULL."""
    return F.concat(F.lit(prefix), col_or_lit(c))


def first_chars(c: str | Column, n: int) -> Column:
    """The first ``n`` characters (code points) of a string."""
    return F.substring(col_or_lit(c), 1, n)
