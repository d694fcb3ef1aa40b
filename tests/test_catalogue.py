"""Works, book pages and erasure against their SQL and literal rows."""

import pytest

from shelfwise.operators.components import connected_components
from shelfwise.plans import catalogue, privacy
from shelfwise.sources.tables import Warehouse
from tests.conftest import assert_matches_sql

JOBS = [(catalogue.combine_book_editions_job, catalogue.COMBINE_BOOK_EDITIONS_SQL),
        (catalogue.book_page_documents_job, catalogue.BOOK_PAGE_DOCUMENTS_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_job_matches_expected_sql(spark, request, which, job, sql):
    sf_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id * 7 % 201 AS a", "(id + 1) * 7 % 201 AS b")
    found = connected_components(chain.union(spark.sql("SELECT 500L, 400L UNION ALL SELECT 900L, 900L")))
    assert {(r["node"], r["component"]) for r in found.collect()} == {(n, 0) for n in range(201)} | {(400, 400), (500, 400)}


def test_editions_meet_through_a_chain_of_titles(spark):
    books = spark.createDataFrame([
        (5, 1, "The  Sea!", None), (4, 1, "x", "the sea"), (4, 1, None, "Sea, The"), (3, 1, "SEA the", None),   # one work through book 4
        (6, 2, "The Sea", None), (7, 1, "Thé Sea", None), (8, None, "The Sea", None), (9, 1, "?!", None), (10, 1, None, None),
    ], "book_id long, authors long, title string, title_without_series string")
    works = catalogue.edition_works(books)
    assert {tuple(r) for r in works.collect()} == {(3, 3), (4, 3), (5, 3), (6, 6), (7, 7), (8, 8), (9, 9), (10, 10)}
    reviews = spark.createDataFrame([(3, 1.0), (5, 4.0), (5, 4.0), (6, None), (None, 2.0), (99, 2.0)], "book_id long, review_rating double")
    rated = {tuple(r) for r in catalogue.work_ratings(works, reviews).where("work_id < 8").collect()}
    assert rated == {(3, 3, 3, 3.0), (6, 1, 1, None), (7, 1, 0, None)}


def test_a_page_shows_the_newest_reviews_with_their_reviewers(spark):
    books = spark.sql("SELECT * FROM VALUES (1L, cast(null AS string), 7L, 'b'), (1L, 'Sea', 8L, 'a'), (2L, null, null, null) "
                      "AS t(book_id, title, authors, format)")
    authors = spark.sql("SELECT * FROM VALUES (7L, 'Zoe'), (8L, 'Ann'), (8L, 'Ann'), (8L, null) AS t(author_id, name)")
    reviews = spark.sql("SELECT *, timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(day) AS record_create_timestamp FROM VALUES "
                        "(11L, 1L, 5L, 'old', 1D, 0), (13L, 1L, 5L, 'tie', 2D, 2), (12L, 1L, null, 'first', 3D, 2), (12L, 1L, null, 'first', 3D, 2), "
                        "(14L, 9L, 5L, 'no such book', 4D, 3) AS t(review_id, book_id, user_id, review_text, review_rating, day)")
    users = spark.sql("SELECT 5L AS user_id, cast(null AS string) AS user_display_name, 'ada' AS user_name")
    pages = {r["book_id"]: r for r in catalogue.book_page_documents(books, authors, reviews, users, newest=2).collect()}
    assert tuple(pages[1][:5]) == (1, "Sea", ["Ann", "Zoe"], 3, [12, 13])
    assert pages[1]["entry"]["format"] == "a"
    assert [(r["review_text"], r["review_rating"], r["reviewer"]) for r in pages[1]["reviews"]] == [("first", 3.0, None), ("tie", 2.0, "ada")]
    assert tuple(pages[2][:5]) == (2, None, [], 0, []) and pages[2]["reviews"] == []


def test_erased_users_leave_no_row_behind(spark, tmp_path):
    tables = {"reviews": spark.sql("SELECT * FROM VALUES ('a', 1L), ('a', 1L), ('b', 2L), ('c', null) AS t(text, user_id)"),
              "users": spark.sql("SELECT 2L AS user_id, 'x' AS name"), "empty": spark.sql("SELECT 1L AS user_id").limit(0)}
    requests = spark.sql("SELECT * FROM VALUES (1L), (1L), (null), (3L) AS t(user_id)")
    store = Warehouse(spark, str(tmp_path / "first"))
    assert {tuple(r) for r in privacy.erase_users(tables, requests, store).collect()} == {
        ("reviews", 4, 2, 2), ("users", 1, 0, 1), ("empty", 0, 0, 0)}
    assert {tuple(r) for r in store.read("reviews").collect()} == {("b", 2), ("c", None)}
    with pytest.raises(ValueError, match="reviews"):
        privacy.erase_users(tables, requests, store)
    again = privacy.erase_users({name: store.read(name) for name in tables}, requests, Warehouse(spark, str(tmp_path / "second")))
    assert {r["rows_erased"] for r in again.collect()} == {0}
