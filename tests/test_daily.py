"""The daily run against a replay that loads one landing day after the other."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.quality import EmptyTableError
from shelfwise.plans import daily
from shelfwise.plans.load import landed_versions
from shelfwise.plans.transforms import process_entity
from shelfwise.schemas import SPECS
from shelfwise.session import run_dir, source_table
from shelfwise.sources.landing import allow_listed_rows, landing_manifest
from shelfwise.sources.tables import Warehouse
from tests.conftest import assert_matches_sql, canonical


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_marts_of_the_daily_run(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    assert_matches_sql(daily.daily_run_catch_up_job(spark, sf_dir), sf_dir, daily.DAILY_RUN_CATCH_UP_SQL)


def replay(spark, source_dir, without=None):
    """Tables after all landing days but one, and what each day changed."""
    files, versions = source_table(spark, source_dir, "landing_files"), landed_versions(spark, source_dir)
    days = sorted({r[0] for r in landing_manifest(files).select(F.to_date("modified_at")).collect()} - {without})
    tables, changes = {e: {} for e in SPECS}, []
    for day in days:
        manifest = landing_manifest(files.where(F.to_date("modified_at") == F.lit(day)))
        for entity, spec in SPECS.items():
            new = {}
            for row in process_entity(spec, allow_listed_rows(manifest, versions[entity], entity)).collect():
                new.setdefault(row[spec.key], []).append(row)
            for key, rows in new.items():
                old = tables[entity].get(key)
                if old is None or Counter(old) != Counter(rows):
                    changes.append((day, entity, key, "updated" if old else "inserted", old and old[0].record_create_timestamp, rows[0].record_create_timestamp))
                tables[entity][key] = rows
    return tables, changes


@pytest.fixture(scope="module", params=["small", "odd"])
def loaded(spark, request):
    source_dir = request.getfixturevalue(request.param)
    return source_dir, daily._warehouse(spark, source_dir, "daily-test"), replay(spark, source_dir)


def test_tables_and_changes_equal_those_of_a_replay(loaded):
    _, (warehouse, feed), (tables, changes) = loaded
    for entity in SPECS:
        assert canonical(daily.current_table(warehouse, entity).collect()) == canonical(r for rows in tables[entity].values() for r in rows)
    assert canonical(daily.change_feed(warehouse, feed).collect()) == canonical(changes)
    assert feed.read("users").select("user_id", "landing_day").distinct().count() == sum(c[1] == "users" for c in changes)


def test_a_withdrawn_day_leaves_no_trace(spark, loaded):
    source_dir, (warehouse, _), (before, _) = loaded
    day = daily.last_day_before(warehouse, "2024-04-01")
    after, _ = replay(spark, source_dir, without=day)
    expected = []
    for entity in SPECS:
        for key, rows in before[entity].items():
            left = after[entity].get(key)
            if left is None or Counter(left) != Counter(rows):
                expected.append((entity, key, "restored" if left else "removed", rows[0].record_create_timestamp, left and left[0].record_create_timestamp))
    assert canonical(daily.withdraw_day(warehouse, day).collect()) == canonical(expected)
    for entity in SPECS:
        assert canonical(daily.current_table(warehouse, entity).collect()) == canonical(r for rows in after[entity].values() for r in rows)
    assert daily.load_landed_days(source_table(spark, source_dir, "landing_files"), landed_versions(spark, source_dir), warehouse) == 0
    assert daily.withdraw_day(warehouse, day).count() == daily.withdraw_day(warehouse, None).count() == 0


def test_files_load_once_and_a_stopped_run_loses_nothing(spark, small, monkeypatch):
    files, versions = source_table(spark, small, "landing_files").orderBy("modified_at"), landed_versions(spark, small)
    warehouse = Warehouse(spark, run_dir(spark, "daily-once"))
    cut = F.lit("2024-04-01").cast("timestamp_ntz")
    first = daily.load_landed_days(files.where(F.col("modified_at") < cut), versions, warehouse)
    stored = daily.current_table(warehouse, "reviews").count()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(daily, "clean_latest", stop)
        daily.load_landed_days(files, versions, warehouse)
    assert daily.current_table(warehouse, "reviews").count() == stored
    second = daily.load_landed_days(files, versions, warehouse)
    assert first > 0 and second > 0 and first + second == landing_manifest(files).count()
    assert daily.load_landed_days(files, versions, warehouse) == 0
    whole = Warehouse(spark, run_dir(spark, "daily-whole"))
    daily.load_landed_days(files, versions, whole)
    for entity in SPECS:
        assert canonical(daily.current_table(warehouse, entity).collect()) == canonical(daily.current_table(whole, entity).collect())


def test_an_empty_table_is_named(spark, small):
    files = source_table(spark, small, "landing_files").where("path NOT LIKE '%/book.csv'")
    root = run_dir(spark, "daily-empty")
    with pytest.raises(EmptyTableError, match="books"):
        daily.daily_run(files, landed_versions(spark, small), Warehouse(spark, f"{root}/w"), Warehouse(spark, f"{root}/m"))
