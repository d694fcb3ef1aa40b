"""Approximate dashboards checked against exact brute force."""

import math

from pyspark.sql import functions as F

from shelfwise.plans import reports
from shelfwise.plans.transforms import processed


def test_distinct_reviewers_within_error(spark, small, odd):
    for sf_dir in (small, odd):
        reviews = processed(spark, sf_dir, "reviews")
        approx = {r.book_id: r.reviewers for r in
                  reports.approx_distinct_reviewers_per_book(reviews).collect()}
        exact = {r.book_id: r.n for r in reviews.where(F.col("book_id").isNotNull())
                 .groupBy("book_id").agg(F.count_distinct("user_id").alias("n")).collect()}
        assert approx.keys() == exact.keys()
        for book, n in exact.items():
            assert abs(approx[book] - n) <= max(1 if n < 20 else 0, 0.05 * n)


def test_rating_quantiles_are_actual_values_near_their_rank(spark, small, odd):
    for sf_dir in (small, odd):
        reviews = processed(spark, sf_dir, "reviews")
        got = {r.author_id: r for r in
               reports.approx_rating_quantiles_per_author(reviews).collect()}
        ratings = {}
        for r in reviews.where(F.col("author_id").isNotNull()
                               & F.col("review_rating").isNotNull()).collect():
            ratings.setdefault(r.author_id, []).append(r.review_rating)
        assert got.keys() == ratings.keys()
        for author, values in ratings.items():
            values.sort()
            n = len(values)
            row = got[author]
            assert row.rated == n
            for p, value in ((0.5, row.median_rating), (0.9, row.p90_rating)):
                target = math.ceil(p * n)
                slack = max(1, 0.01 * n)
                positions = [i + 1 for i, v in enumerate(values) if v == value]
                assert positions and min(abs(i - target) for i in positions) <= slack
