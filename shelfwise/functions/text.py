"""Whitespace cleaning for names and review text.

Whitespace means the Unicode White_Space characters (tab, LF, VT, FF, CR,
space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F,
U+3000) plus the four separators U+001C-U+001F that Python's ``str.split``
also treats as whitespace.  Zero-width characters are not whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: one run of whitespace as defined above.
WHITESPACE_RUN = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+"

# The same characters spelt out, for engines without Unicode properties.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                    "\u2028\u2029\u202f\u205f\u3000"
                    "\x1c\x1d\x1e\x1f")

# RE2 (DuckDB) character class for one whitespace run, used by the expected-result SQL.
WHITESPACE_RUN_RE2 = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+")


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze_whitespace(c: Column | str) -> Column:
    """Collapse every whitespace run to one space and trim both ends.

    Null stays null and only-whitespace gives ``''``.  Applying it twice
    changes nothing.
    """
    return F.trim(F.regexp_replace(as_column(c), WHITESPACE_RUN, " "))


def clean_review_text(c: Column | str) -> Column:
    """Make review text one clean line.

    Line feeds are deleted first, so the words around one fuse
    (``"one\\ntwo"`` becomes ``"onetwo"``); then whitespace is squeezed.
    """
    return squeeze_whitespace(F.replace(as_column(c), F.lit("\n"), F.lit("")))
