"""Entity specs and table schemas.

One spec per entity replaces four near-identical load paths: it names the
entity's landed table, the file name that lands it, its key, its version
column and the typed warehouse schema (columns in table order).  Keys are not
declared in the Parquet tables themselves; they live here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

VERSION_COLUMN = "record_create_timestamp"

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_B = T.BooleanType()
_H = T.ShortType()
_TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


AUTHORS = _schema(
    ("author_id", _L), ("name", _S), ("role", _S), ("profile_url", _S),
    ("average_rating", _D), ("rating_count", _I), ("text_review_count", _I),
    (VERSION_COLUMN, _TS))

# Processed reviews: the two review dates are parsed to wall-clock timestamps.
REVIEWS = _schema(
    ("review_id", _L), ("user_id", _L), ("book_id", _L), ("author_id", _L),
    ("review_text", _S), ("review_rating", _D), ("review_votes", _I),
    ("spoiler_flag", _B), ("spoiler_state", _S),
    ("review_added_date", _TS), ("review_updated_date", _TS),
    ("review_read_count", _I), ("comments_count", _I), ("review_url", _S),
    (VERSION_COLUMN, _TS))

# Raw reviews as landed: the review dates are still text.
RAW_REVIEWS = _schema(*[
    (f.name, _S if f.name in ("review_added_date", "review_updated_date") else f.dataType)
    for f in REVIEWS.fields])

BOOKS = _schema(
    ("book_id", _L), ("title", _S), ("title_without_series", _S),
    ("image_url", _S), ("book_url", _S), ("num_pages", _I), ("format", _S),
    ("edition_information", _S), ("publisher", _S),
    ("publication_day", _H), ("publication_year", _H), ("publication_month", _H),
    ("average_rating", _D), ("ratings_count", _I), ("description", _S),
    ("authors", _L), ("published", _H), (VERSION_COLUMN, _TS))

USERS = _schema(
    ("user_id", _L), ("user_name", _S), ("user_display_name", _S),
    ("location", _S), ("profile_link", _S), ("uri", _S),
    ("user_image_url", _S), ("small_image_url", _S), ("has_image", _B),
    (VERSION_COLUMN, _TS))


@dataclass(frozen=True)
class EntitySpec:
    """What the load jobs need to know about one entity."""

    entity: str            # warehouse table name: authors, books, reviews, users
    versions_table: str    # landed table holding every version
    file_name: str         # landing-zone file name on the allow-list
    key: str
    schema: T.StructType   # processed / warehouse schema, table order
    raw_schema: T.StructType = field(default=None)  # landed text schema

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def landed_schema(self) -> T.StructType:
        return self.raw_schema or self.schema


AUTHOR_SPEC = EntitySpec("authors", "author_versions", "author.csv", "author_id", AUTHORS)
REVIEW_SPEC = EntitySpec("reviews", "review_versions", "reviews.csv", "review_id", REVIEWS,
                         RAW_REVIEWS)
BOOK_SPEC = EntitySpec("books", "book_versions", "book.csv", "book_id", BOOKS)
USER_SPEC = EntitySpec("users", "user_versions", "user.csv", "user_id", USERS)

# Load order of the warehouse quality gate: authors, reviews, books, users.
SPECS: dict[str, EntitySpec] = {
    s.entity: s for s in (AUTHOR_SPEC, REVIEW_SPEC, BOOK_SPEC, USER_SPEC)}

# Landing-zone file names that count, exactly as written (case matters).
ALLOWED_FILE_NAMES = {s.file_name: s.entity for s in SPECS.values()}

# Author attributes carried into the author marts, in mart column order.
AUTHOR_MART_COLUMNS = ["name", "role", "profile_url", "average_rating", "rating_count",
                       "text_review_count", VERSION_COLUMN]
# Book attributes carried into the book marts: every book column but the key.
BOOK_MART_COLUMNS = [c for c in BOOKS.fieldNames() if c != "book_id"]
