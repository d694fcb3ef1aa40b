import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.filters import filter_open_interval
from shelfwise.operators.merge import upsert
from shelfwise.operators.quality import EmptyTableError, check_not_empty, quality_report
from shelfwise.operators.ranking import enrich_top_k, top_k
from shelfwise.operators.versions import (late_arrivals, latest_by_key, max_version_by_key,
                                          validity_intervals)
from shelfwise.plans.marts import best_books, recommend_books
from shelfwise.sources.landing import landing_manifest
from tests.conftest import canonical

T0 = dt.datetime(2024, 1, 1)


def ts(n):
    return None if n is None else T0 + dt.timedelta(hours=n)


def test_latest_by_key_keeps_ties_and_drops_nulls(spark):
    rows = [(1, ts(1), "a"), (1, ts(2), "b"), (1, ts(2), "c"), (None, ts(5), "n"),
            (2, None, "z"), (3, None, "y"), (3, ts(1), "x"), (4, ts(3), "d"), (4, ts(3), "d")]
    df = spark.createDataFrame(rows, "k long, record_create_timestamp timestamp_ntz, v string")
    got = sorted(r.v for r in latest_by_key(df, "k").collect())
    assert got == ["b", "c", "d", "d", "x"]


def test_latest_by_key_equals_max_and_join(spark, medium):
    raw = spark.read.parquet(f"{medium}/review_versions.parquet")
    present = raw.where(F.col("review_id").isNotNull()
                        & F.col("record_create_timestamp").isNotNull())
    maxima = present.groupBy("review_id").agg(F.max("record_create_timestamp").alias("m"))
    joined = (present.join(maxima, "review_id")
              .where(F.col("record_create_timestamp") == F.col("m")).drop("m"))
    got = latest_by_key(raw, "review_id").select(*raw.columns)
    assert canonical(got.collect()) == canonical(joined.select(*raw.columns).collect())
    # Selecting again changes nothing.
    again = latest_by_key(got, "review_id")
    assert again.count() == got.count()


def test_upsert_staged_rows_win_and_repeat(spark):
    schema = "k long, record_create_timestamp timestamp_ntz, v string"
    target = spark.createDataFrame([(1, ts(9), "a"), (2, ts(1), "b")], schema)
    staged = spark.createDataFrame([(1, ts(2), "c"), (3, ts(1), "d"), (3, ts(1), "e")], schema)
    once = upsert(target, staged, "k")
    assert sorted(r.v for r in once.collect()) == ["b", "c", "d", "e"]
    twice = upsert(once, staged, "k")
    assert canonical(twice.collect()) == canonical(once.collect())


def test_filter_open_interval_excludes_both_bounds(spark):
    start, end = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 31)
    us = dt.timedelta(microseconds=1)
    df = spark.createDataFrame([(start,), (start + us,), (end - us,), (end,), (None,)],
                               "record_create_timestamp timestamp_ntz")
    got = [r[0] for r in filter_open_interval(df, "record_create_timestamp",
                                              "2024-05-01 00:00:00",
                                              "2024-05-31 00:00:00").collect()]
    assert sorted(got) == [start + us, end - us]


def test_top_k_ties_by_key_nulls_last(spark):
    rows = [(k, 3.0) for k in range(20, 9, -1)] + [(None, 3.0), (99, None)]
    df = spark.createDataFrame(rows, "k long, m double")
    got = [r.k for r in top_k(df, "m", "k", 10).collect()]
    assert got == list(range(10, 20))


def test_enrich_after_cut_is_not_refilled(spark):
    ranked = spark.createDataFrame([(k, 100 - k) for k in range(1, 13)], "k long, c long")
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(2, 13)], "k long, name string")
    got = enrich_top_k(top_k(ranked, "c", "k", 10), dim, "k", ["name"]).collect()
    assert sorted(r.k for r in got) == list(range(2, 11))


def test_best_books_rounds_half_to_even(spark):
    from shelfwise.schemas import BOOK_MART_COLUMNS
    cols = ", ".join(f"{c} string" for c in BOOK_MART_COLUMNS)
    rating = spark.createDataFrame(
        [(i, m) + (None,) * len(BOOK_MART_COLUMNS) for i, m in [(1, 4.6), (2, 2.5), (3, 3.5)]],
        f"book_id long, average_reviews_rating double, {cols}")
    count = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "book_id long, review_count long")
    got = {r.book_id: r.average_reviews_rating for r in best_books(rating, count).collect()}
    assert got == {1: 5, 2: 2, 3: 4}
    empty = best_books(rating.limit(0), count)
    assert empty.count() == 0 and empty.columns[:3] == ["book_id", "average_reviews_rating",
                                                         "review_count"]


def test_recommend_books_strict_thresholds(spark):
    books = spark.createDataFrame(
        [(f"t{i}", i, b, 10) for i, (b, _) in enumerate([(3.5, 4.0), (4.0, 3.5), (3.51, 3.51),
                                                         (None, 5.0)])],
        "title string, authors long, average_rating double, ratings_count int")
    authors = spark.createDataFrame(
        [(i, f"a{i}", a) for i, (_, a) in enumerate([(3.5, 4.0), (4.0, 3.5), (3.51, 3.51),
                                                     (None, 5.0)])],
        "author_id long, name string, average_rating double")
    got = recommend_books(books, authors).collect()
    assert [(r.title, r.author) for r in got] == [("t2", "a2")]


def test_check_not_empty_names_first_empty(spark):
    one = spark.range(1).toDF("x")
    report = quality_report({"first": one, "second": one.limit(0), "third": one.limit(0)})
    with pytest.raises(EmptyTableError, match="second"):
        check_not_empty(report)


def test_landing_manifest_exact_names(spark):
    paths = ["landing/d/u/author.csv", "landing/d/u/Reviews.csv", "landing/d/u/user.CSV",
             "landing/d/u/book.csv.tmp", "landing/d/u/reviews.csv", "landing/d/u/_SUCCESS"]
    files = spark.createDataFrame([(i, p, 1, T0) for i, p in enumerate(paths)],
                                  "file_id long, path string, size_bytes long, "
                                  "modified_at timestamp_ntz")
    got = {(r.file_name, r.entity) for r in landing_manifest(files).collect()}
    assert got == {("author.csv", "authors"), ("reviews.csv", "reviews")}


def test_max_version_by_key(spark):
    rows = [(1, ts(1)), (1, ts(2)), (1, ts(2)), (2, None), (None, ts(1))]
    df = spark.createDataFrame(rows, "k long, record_create_timestamp timestamp_ntz")
    got = {r.k: tuple(r)[1:] for r in max_version_by_key(df, "k").collect()}
    assert got == {1: (ts(2), 3, 2), 2: (None, 1, 0)}


def test_late_arrivals_match_brute_force(spark):
    files = spark.createDataFrame([(1, ts(10)), (2, ts(20)), (3, ts(20))],
                                  "file_id long, modified_at timestamp_ntz")
    rows = [(7, 1, ts(5)), (7, 2, ts(3)), (7, 3, ts(4)), (7, 3, ts(6)), (8, 2, ts(1)),
            (8, 1, ts(2)), (None, 1, ts(9))]
    df = spark.createDataFrame(rows, "k long, file_id long, record_create_timestamp timestamp_ntz")
    order = {1: (ts(10), 1), 2: (ts(20), 2), 3: (ts(20), 3)}
    expected = []
    for k, f, t in rows:
        if k is None:
            continue
        seen = [t2 for k2, f2, t2 in rows if k2 == k and order[f2] < order[f]]
        if seen and max(seen) > t:
            expected.append((k, f, t, max(seen)))
    got = late_arrivals(df, files, "k").collect()
    assert canonical(got) == canonical(expected)


def test_validity_intervals_share_next_version(spark):
    rows = [(1, ts(1), "a"), (1, ts(1), "b"), (1, ts(3), "c"), (2, ts(2), "d")]
    df = spark.createDataFrame(rows, "k long, record_create_timestamp timestamp_ntz, v string")
    got = {r.v: (r.valid_to, r.is_current) for r in validity_intervals(df, "k").collect()}
    assert got == {"a": (ts(3), False), "b": (ts(3), False), "c": (None, True),
                   "d": (None, True)}


def test_late_arrivals_and_intervals_random_against_brute_force(spark):
    import random
    rng = random.Random(5)
    files = [(f, T0 + dt.timedelta(hours=rng.randrange(0, 96))) for f in range(1, 13)]
    order = {f: (m, f) for f, m in files}
    rows = [(rng.choice([1, 2, 3, None]), rng.randrange(1, 13),
             rng.choice([None] + [ts(h) for h in range(0, 120, 7)])) for _ in range(150)]
    fdf = spark.createDataFrame(files, "file_id long, modified_at timestamp_ntz")
    rdf = spark.createDataFrame(rows, "k long, file_id long, record_create_timestamp timestamp_ntz")
    expected = []
    for k, f, t in rows:
        if k is None or t is None:
            continue
        seen = [t2 for k2, f2, t2 in rows
                if k2 == k and t2 is not None and order[f2] < order[f]]
        if seen and max(seen) > t:
            expected.append((k, f, t, max(seen)))
    assert canonical(late_arrivals(rdf, fdf, "k").collect()) == canonical(expected)
    present = [(k, f, t) for k, f, t in rows if k is not None and t is not None]
    got = validity_intervals(rdf.where("k is not null and record_create_timestamp is not null"),
                             "k").select("k", "file_id", "record_create_timestamp",
                                         "valid_to").collect()
    want = [(k, f, t, min([t2 for k2, _, t2 in present if k2 == k and t2 > t], default=None))
            for k, f, t in present]
    assert canonical(got) == canonical(want)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_upsert_properties_random(spark, seed):
    import random
    rng = random.Random(seed)
    schema = "k long, record_create_timestamp timestamp_ntz, v string"

    def rows(n, keys):
        return [(rng.choice(keys), ts(rng.randrange(5)), f"v{rng.randrange(9)}")
                for _ in range(n)]

    # Processed batches never carry a null key; stored rows may.
    target_rows, staged_rows = rows(12, [1, 2, 3, 4, None]), rows(6, [1, 2, 3, 4])
    target = spark.createDataFrame(target_rows, schema)
    staged = spark.createDataFrame(staged_rows, schema)
    merged = upsert(target, staged, "k")
    staged_keys = {k for k, _, _ in staged_rows if k is not None}
    expected = staged_rows + [r for r in target_rows if r[0] not in staged_keys]
    assert canonical(merged.collect()) == canonical(expected)
    assert canonical(upsert(merged, staged, "k").collect()) == canonical(expected)
