"""Reports and checks over a tiny made-up set of landed tables, against rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from shelfwise.plans import checks, reports
from shelfwise.schemas import SPECS
from tests.conftest import canonical

DAY1, NIGHT1, DAY2, OLD = (dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 23, 59, 59), dt.datetime(2024, 1, 2), dt.datetime(2023, 1, 1))
REVIEW = ("review_id", "user_id", "book_id", "author_id", "review_rating", "review_votes", "spoiler_flag", "record_create_timestamp", "file_id")
ROWS = {
    "reviews": (REVIEW, [
        (1, 1, 1, 1, 1.0, 9, False, OLD, 1),            # superseded by the next row
        (1, 1, 1, 1, 5.0, 2, True, DAY1, 1),
        (2, 1, 1, 2, None, None, None, NIGHT1, 1),
        (3, 2, 2, 1, 3.0, 1, False, DAY2, 2), (3, 2, 2, 1, 3.0, 1, False, DAY2, 2),
        (4, None, None, None, 2.0, 0, False, DAY2, 2),
        (None, 1, 1, 1, 1.0, 1, True, DAY2, 2), (5, 1, 1, 1, 1.0, 1, True, None, 1)]),
    "books": (("book_id", "title", "authors", "average_rating", "record_create_timestamp", "file_id"), [
        (1, "Sea", 1, 4.0, DAY1, 1), (2, "Sky", 9, None, DAY1, 1), (3, "Sun", None, 2.0, DAY1, 1)]),
    "authors": (("author_id", "name", "average_rating", "record_create_timestamp", "file_id"), [(1, "Ann", 4.5, DAY1, 1), (2, "Bob", None, DAY1, 1)]),
    "users": (("user_id", "record_create_timestamp", "file_id"), [(1, DAY1, 1)]),
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("landed")
    for entity, (columns, rows) in ROWS.items():
        spec = SPECS[entity]
        schema = T.StructType([*spec.landed_schema.fields, T.StructField("file_id", T.LongType())])
        full = [tuple(dict(zip(columns, row, strict=True)).get(name) for name in schema.fieldNames()) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{root}/{spec.versions_table}.parquet")
    files = [(i, f"2024/{i}/reviews.csv", 10, DAY1) for i in (1, 2, 3)]
    spark.createDataFrame(files, "file_id long, path string, size_bytes long, modified_at timestamp_ntz").write.parquet(f"{root}/landing_files.parquet")
    return str(root)


EXPECTED = [
    (reports.daily_review_volume_job, [(DAY1.date(), 2, 2, 5.0), (DAY2.date(), 3, 2, 8 / 3)]),
    (reports.user_review_summary_job, [(1, 2, 1, 5.0, 1, DAY1, NIGHT1), (2, 2, 1, 3.0, 0, DAY2, DAY2)]),
    (reports.book_review_stats_job, [(1, "Sea", 2, 1, 5.0, 5.0, 5.0, 2), (2, "Sky", 2, 2, 3.0, 3.0, 3.0, 2)]),
    (reports.spoiler_share_by_book_job, [(1, 1, 1, 1.0), (2, 2, 0, 0.0)]),
    (reports.book_rating_consistency_job, [(1, 4.0, 5.0, 1, 1.0), (2, None, 3.0, 2, None)]),
    (reports.author_rating_consistency_job, [(1, 4.5, 11 / 3, 3, 11 / 3 - 4.5)]),
    (reports.review_count_per_author_job, [(1, 3, 2), (2, 1, 1), (None, 1, 1)]),
    (reports.mean_rating_per_book_job, [(1, 1, 5.0), (2, 2, 3.0), (None, 1, 2.0)]),
    (checks.orphan_reviews_job, [(3, 2, 1, 2, False, False, True)] * 2 + [(4, None, None, None, True, True, True)]),
    (checks.books_missing_author_job, [(2, "Sky", 9), (3, "Sun", None)]),
    (checks.review_author_mismatch_job, [(2, 1, 2, 1)] + [(3, 2, 1, 9)] * 2),
    (checks.null_key_quarantine_job, [("review_versions", 2, None, DAY2, "null key"), ("review_versions", 1, 5, None, "null version")]),
    (checks.version_depth_histogram_job, [("review_versions", 1, 3), ("review_versions", 2, 2), ("book_versions", 1, 3),
                                          ("author_versions", 1, 2), ("user_versions", 1, 1)]),
    (checks.landing_file_row_counts_job, [(1, "2024/1/reviews.csv", 10, OLD, NIGHT1), (2, "2024/2/reviews.csv", 4, DAY2, DAY2),
                                          (3, "2024/3/reviews.csv", 0, None, None)]),
]


@pytest.mark.parametrize("job, rows", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_report_gives_the_rows_worked_out_by_hand(spark, landed, job, rows):
    assert canonical(tuple(r) for r in job(spark, landed).collect()) == canonical(rows)
