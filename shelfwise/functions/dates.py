"""Review date parsing.

Review dates arrive as text like ``Tue Feb 11 18:08:25 -0800 2020``.  The
parse reads tokens by position after squeezing whitespace: token 2 is an
English month abbreviation in any case, token 3 the day, token 4 ``H:M:S``
with one or two digits each and token 6 the year.  The weekday (token 1) and
the offset (token 5) are ignored, as is anything after token 6, so the value
is the written wall-clock time and is never shifted by the offset.  Anything
that does not fit, or names an impossible date or time, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import as_column, squeeze_whitespace

# English month abbreviations, lower case, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]



def _month_number(abbreviation: Column) -> Column:
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, start=1)
                            for x in (F.lit(m), F.lit(i))])
    return F.try_element_at(months, F.lower(abbreviation))

def _digits(c: Column, max_len: int) -> Column:
    """1..max_len characters, all ASCII digits (a translate, not a regex)."""
    return ((F.length(c) >= 1) & (F.length(c) <= max_len)
            & (F.translate(c, "0123456789", "") == ""))


def parse_review_timestamp(c: Column | str) -> Column:
    """Parse review date text to ``timestamp_ntz``; malformed text gives null.

    After the squeeze, one split on the space gives the tokens (at most seven:
    the six that count and the ignored rest); the parts are checked with
    plain string functions, so the only regular expression per value is the
    whitespace squeeze.
    """
    tokens = F.split(squeeze_whitespace(as_column(c)), " ", 7)
    day_text, year_text = F.get(tokens, 2), F.get(tokens, 5)
    clock = F.split(F.get(tokens, 3), ":")
    hour_text, minute_text, second_text = F.get(clock, 0), F.get(clock, 1), F.get(clock, 2)
    well_formed = ((F.size(tokens) >= 6) & _digits(day_text, 9) & _digits(year_text, 9)
                   & (F.size(clock) == 3) & _digits(hour_text, 2) & _digits(minute_text, 2)
                   & _digits(second_text, 2))
    year, day = year_text.try_cast("int"), day_text.try_cast("int")
    hour, minute = hour_text.try_cast("int"), minute_text.try_cast("int")
    second = second_text.try_cast("int")
    # make_timestamp rolls second 60 into the next minute; a written :60 is invalid.
    return F.when(
        well_formed & (second < 60) & (year >= 1) & (year <= 9999),
        F.try_make_timestamp_ntz(year, _month_number(F.get(tokens, 1)), day, hour, minute,
                                 second))


def review_date_is_valid(c: Column | str) -> Column:
    """True when the text is null or parses; false for present, unparsable text."""
    return as_column(c).isNull() | parse_review_timestamp(c).isNotNull()
