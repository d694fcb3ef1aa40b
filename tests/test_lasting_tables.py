"""Jobs that publish tables replace them in one lasting folder."""

import datetime as dt

import pytest

from shelfwise.operators.versions import row_digest
from shelfwise.plans import load, marts
from shelfwise.session import TABLES_SETTING
from shelfwise.sources.tables import Warehouse


@pytest.fixture
def lasting(spark, tmp_path):
    spark.conf.set(TABLES_SETTING, str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset(TABLES_SETTING)


def test_a_rerun_replaces_the_mart(spark, small, lasting):
    first = marts.popular_authors_review_count_job(spark, small).collect()
    again = marts.popular_authors_review_count_job(spark, small).collect()
    store = Warehouse(spark, f"{lasting}/marts")
    assert sorted(first) == sorted(again) == sorted(store.read("popular_authors_review_count").collect())
    assert store.current_version("popular_authors_review_count") == 2


def test_a_rerun_replaces_the_export(spark, small, lasting):
    n = load.processed_csv_export_books_job(spark, small).count()
    assert load.processed_csv_export_books_job(spark, small).count() == n > 0


def test_a_backfill_replaces_only_its_months(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    april, may, june = (dt.date(2024, m, 1) for m in (4, 5, 6))
    schema = "month date, author_id long, review_count long, name string"
    marts.backfill_months(store, "top", spark.createDataFrame([(april, 1, 5, "a"), (may, 1, 4, "a"), (may, 2, 3, "b")], schema))
    marts.backfill_months(store, "top", spark.createDataFrame([(may, 3, 9, None), (june, 1, 1, "a")], schema))
    found = store.read("top").select("month", "author_id", "review_count", "name").collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [(april, 1, 5, "a"), (may, 3, 9, None), (june, 1, 1, "a")]


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null"), ("a,", "b"), ("a", ",b"), ('a","', "b"), (None, None)]
    df = spark.createDataFrame(rows + rows, "x string, y string")
    assert df.select(row_digest(df.columns)).distinct().count() == len(rows)
