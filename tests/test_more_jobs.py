"""Jobs without expected-result SQL, checked against the library's own plans."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.quality import EmptyTableError
from shelfwise.plans import load, marts
from shelfwise.plans.transforms import processed
from tests.conftest import canonical


def test_inferred_books_scan_round_trips(spark, small):
    inferred = load.csv_scan_inferred_books_job(spark, small)
    types = dict(inferred.dtypes)
    assert types["title"] == "string"
    assert types["average_rating"] == "double"
    assert types["book_id"] in ("int", "bigint")
    books = processed(spark, small, "books")
    cast = inferred.select(*[F.col(f.name).cast(f.dataType) for f in books.schema.fields])
    assert canonical(cast.collect()) == canonical(books.collect())


def test_caller_sql_matches_dataframe_marts(spark, small):
    reviews = processed(spark, small, "reviews")
    authors = processed(spark, small, "authors")
    books = processed(spark, small, "books")
    results = load.run_sql(spark, load.MART_STATEMENTS,
                           {"start": marts.WINDOW_START, "end": marts.WINDOW_END},
                           {"reviews": reviews, "authors": authors, "books": books})
    by_sql = results["popular_authors_review_count"]
    by_df = marts.popular_authors_review_count(reviews, authors)
    assert canonical(by_sql.collect()) == canonical(by_df.collect())
    counts = {r.statement: r.row_count for r in load.run_sql_marts_job(spark, small).collect()}
    assert counts["popular_authors_review_count"] == by_df.count()


def test_marts_gate_reports_in_order_and_fails_on_empty(spark, small, monkeypatch):
    report = marts.marts_quality_gate_job(spark, small).collect()
    assert [r.table_name for r in report] == [
        "popular_authors_review_count", "popular_authors_average_rating",
        "popular_books_review_count", "popular_books_average_rating"]
    assert all(r.passed and r.row_count > 0 for r in report)
    # A window with no reviews empties every list: the gate names the first.
    monkeypatch.setattr(marts, "popular_books_review_count",
                        lambda r, b, *a, **k: marts.leaderboard(
                            r.limit(0), b, "book_id", "review_count", F.count("review_id"),
                            marts.BOOK_MART_COLUMNS))
    with pytest.raises(EmptyTableError, match="popular_books_review_count"):
        marts.marts_quality_gate_job(spark, small)


def test_best_keys_are_on_both_lists(spark, small):
    reviews = processed(spark, small, "reviews")
    for dim, key, by_rating, by_count, best in (
            (processed(spark, small, "authors"), "author_id",
             marts.popular_authors_average_rating, marts.popular_authors_review_count,
             marts.best_authors),
            (processed(spark, small, "books"), "book_id",
             marts.popular_books_average_rating, marts.popular_books_review_count,
             marts.best_books)):
        rating, count = by_rating(reviews, dim), by_count(reviews, dim)
        keys = {r[0] for r in best(rating, count).select(key).collect()}
        assert keys
        assert keys == ({r[0] for r in rating.select(key).collect()}
                        & {r[0] for r in count.select(key).collect()})
