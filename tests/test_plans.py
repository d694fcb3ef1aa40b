"""Physical-plan checks: what runs in the JVM, what reaches the scan, what shuffles."""

from shelfwise.operators.merge import delete_matching
from shelfwise.operators.versions import latest_by_key
from shelfwise.plans import marts, transforms
from shelfwise.plans.checks import orphan_reviews
from shelfwise.plans.load import bucketed_author_reviews
from shelfwise.plans.transforms import processed
from shelfwise.sources.tables import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transforms_run_without_python(spark, small):
    for entity in ("authors", "reviews", "books", "users"):
        plan = _plan(processed(spark, small, entity))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_window_start_reaches_every_review_scan(spark, small):
    for job in (marts.best_authors, marts.best_books):
        reviews = transforms.processed_reviews_since(spark, small, marts.WINDOW_START)
        dim = processed(spark, small, "authors" if job is marts.best_authors else "books")
        lists = ((marts.popular_authors_average_rating, marts.popular_authors_review_count)
                 if job is marts.best_authors else
                 (marts.popular_books_average_rating, marts.popular_books_review_count))
        plan = _plan(job(*(make(reviews, dim) for make in lists)))
        scans = [x for x in plan.splitlines() if "FileScan" in x and "review_id" in x]
        assert scans and all("GreaterThan(record_create_timestamp" in x for x in scans)
        assert "TakeOrderedAndProject" in plan


def test_versions_of_a_hot_key_are_split(spark, tmp_path):
    path = str(tmp_path / "hot")
    (spark.range(400_000).selectExpr(
        "if(id % 10 < 6, 0L, id) as review_id", "timestamp_ntz'2024-01-01 00:00:00' as record_create_timestamp",
        "uuid() as text").write.parquet(path))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    hot = spark.read.parquet(path)
    staged = spark.range(0, 400_000, 7).selectExpr("id + 1 as review_id")
    refs = hot.selectExpr("uuid() as review_id", "review_id as book_id", "1L as author_id", "1L as user_id")
    books, one = staged.toDF("book_id"), spark.range(1, 2)
    orphans = orphan_reviews(refs, books, one.toDF("author_id"), one.toDF("user_id"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for df in (latest_by_key(hot, "review_id"), delete_matching(hot, staged, "review_id"), orphans):
            df.collect()
            assert "skew=true" in _plan(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_top_k_list_is_broadcast(spark, small):
    df = marts.popular_books_review_count(processed(spark, small, "reviews"),
                                          processed(spark, small, "books"))
    df.collect()
    assert "BroadcastHashJoin" in _plan(df) or "BroadcastExchange" in _plan(df)


def test_only_listed_books_are_deduplicated(spark, small):
    df = marts.popular_books_review_count(transforms.processed_reviews_since(spark, small, marts.WINDOW_START),
                                          transforms.processed_for_keys(spark, small, "books"))
    whole = marts.popular_books_review_count(processed(spark, small, "reviews"), processed(spark, small, "books"))
    assert sorted(df.collect()) == sorted(whole.collect())
    # Every scan of books is cut to the broadcast list before anything is shuffled.
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scans = [i for i, x in enumerate(lines) if "Relation" in x and "title" in x]
    assert scans and all(any("LeftSemi" in x for x in lines[i - 3:i]) for i in scans)


def test_bucketed_join_reads_buckets_without_exchange(spark, small, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = bucketed_author_reviews(processed(spark, small, "authors"),
                                     processed(spark, small, "reviews"),
                                     str(tmp_path / "bucketed"), 4)
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_refresh_marts_rerun_overwrites_and_append_doubles(spark, small, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    for entity in ("authors", "reviews", "books", "users"):
        warehouse.replace(entity, processed(spark, small, entity))
    mart_store = Warehouse(spark, str(tmp_path / "marts"))
    first = {r.mart: r.row_count for r in marts.refresh_marts(warehouse, mart_store).collect()}
    again = {r.mart: r.row_count for r in marts.refresh_marts(warehouse, mart_store).collect()}
    assert first == again and set(first) == set(marts.MART_ORDER)
    appended = Warehouse(spark, str(tmp_path / "marts_append"))
    marts.refresh_marts(warehouse, appended, mode="append")
    doubled = {r.mart: r.row_count for r in
               marts.refresh_marts(warehouse, appended, mode="append").collect()}
    assert doubled == {k: 2 * v for k, v in first.items()}


def test_strict_transform_fails_on_bad_latest_date_only(spark):
    import datetime as dt

    import pytest

    from shelfwise.schemas import RAW_REVIEWS
    cols = RAW_REVIEWS.fieldNames()

    def row(version, added):
        values = dict.fromkeys(cols)
        values.update(review_id=1, review_added_date=added,
                      record_create_timestamp=dt.datetime(2024, 1, version))
        return tuple(values[c] for c in cols)

    superseded = spark.createDataFrame([row(1, "bad"), row(2, "Tue Feb 11 18:08:25 -0800 2020")],
                                       RAW_REVIEWS)
    assert transforms.transform_reviews_strict(superseded).count() == 1
    latest_bad = spark.createDataFrame([row(2, "bad"), row(1, "Tue Feb 11 18:08:25 -0800 2020")],
                                       RAW_REVIEWS)
    with pytest.raises(transforms.ReviewDateError):
        transforms.transform_reviews_strict(latest_bad)
