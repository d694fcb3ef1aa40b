"""Reader statistics against their SQL, literal rows and an exact solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import readers
from shelfwise.plans.transforms import processed
from tests.conftest import assert_matches_sql

JOBS = [(readers.readers_also_reviewed_job, readers.READERS_ALSO_REVIEWED_SQL),
        (readers.book_review_keywords_job, readers.BOOK_REVIEW_KEYWORDS_SQL),
        (readers.review_text_length_profile_job, readers.REVIEW_TEXT_LENGTH_PROFILE_SQL),
        (readers.reviewer_retention_job, readers.REVIEWER_RETENTION_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_job_matches_expected_sql(spark, request, which, job, sql):
    sf_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


def test_a_user_with_very_many_books_loses_no_pair(spark, monkeypatch):
    monkeypatch.setattr(readers, "CHUNK", 4)
    reviews = spark.range(60).selectExpr("id % 2 AS user_id", "id div 2 AS book_id")
    found = readers.readers_also_reviewed(reviews, k=100)
    assert found.count() == 30 * 29 and found.where("common_reviewers <> 2 OR similarity <> 1").count() == 0


def test_pairs_of_a_few_users_spread_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(readers, "CHUNK", 4)
    monkeypatch.setattr(readers, "TASK_PAIRS", 200)
    pairs = readers.book_pairs(spark.range(120).selectExpr("id % 2 AS user_id", "id div 2 AS book_id"))
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2 * 60 * 59 // 2 and max(per_task) < 3 * 200


def exact_ratings(rows, penalty=5.0):
    users, books = sorted({u for u, _, _ in rows}), sorted({b for _, b, _ in rows})
    n = len(users) + len(books)
    mean = np.mean([r for _, _, r in rows])
    system, right = np.eye(n) * penalty, np.zeros(n)
    for u, b, r in rows:
        pair = [users.index(u), len(users) + books.index(b)]
        system[np.ix_(pair, pair)] += 1
        right[pair] += r - mean
    return dict(zip(books, mean + np.linalg.solve(system, right)[len(users):], strict=True))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_adjusted_ratings_equal_the_exact_solution(spark, request, which):
    reviews = processed(spark, request.getfixturevalue(which), "reviews")
    rows = reviews.dropna(subset=["user_id", "book_id", "review_rating"]).groupBy("user_id", "book_id").agg(F.avg("review_rating")).collect()
    expected = exact_ratings([tuple(r) for r in rows])
    found = {r["book_id"]: r["adjusted_rating"] for r in readers.leniency_adjusted_book_ratings(reviews).collect()}
    assert found.keys() == expected.keys()
    assert max(abs(found[b] - expected[b]) for b in found) < 0.001


def test_equal_ratings_stay_as_they_are(spark):
    reviews = spark.range(50).selectExpr("id % 7 AS user_id", "id % 5 AS book_id", "3.5D AS review_rating")
    assert {r["adjusted_rating"] for r in readers.leniency_adjusted_book_ratings(reviews).collect()} == {3.5}
    assert readers.leniency_adjusted_book_ratings(reviews.limit(0)).count() == 0


def test_words_keep_accents_and_combining_marks(spark):
    reviews = spark.createDataFrame([(1, "Été\tété! été हिन्दी　x1"), (2, "x1 other"), (None, "lost"), (3, None)], "book_id int, review_text string")
    found = {(r["book_id"], r["word"], r["occurrences"]) for r in readers.book_review_keywords(reviews).collect()}
    assert found == {(1, "été", 2), (1, "été", 1), (1, "हिन्दी", 1), (2, "other", 1)}


def test_months_without_active_users_appear(spark):
    reviews = spark.sql("SELECT * FROM VALUES (1, timestamp_ntz'2024-01-31 23:59:59'), (1, timestamp_ntz'2024-03-01 00:00:00'), "
                        "(2, timestamp_ntz'2024-03-05 00:00:00') AS t(user_id, record_create_timestamp)")
    found = sorted((str(r[0]), *r[1:]) for r in readers.reviewer_retention(reviews).collect())
    assert found == [("2024-01-01", 0, 1, 1, 1.0), ("2024-01-01", 1, 1, 0, 0.0), ("2024-01-01", 2, 1, 1, 1.0), ("2024-03-01", 0, 1, 1, 1.0)]
    assert readers.reviewer_retention(reviews.limit(0)).count() == 0
