"""Column expressions used by the load jobs; all run inside the JVM."""

from shelfwise.functions.dates import parse_review_timestamp, review_date_is_valid
from shelfwise.functions.text import clean_review_text, squeeze_whitespace

__all__ = ["squeeze_whitespace", "clean_review_text", "parse_review_timestamp",
           "review_date_is_valid"]
