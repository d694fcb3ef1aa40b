"""End to end: two landed batches through the daily load, then a rerun."""

from pyspark.sql import functions as F

from shelfwise.plans.load import BATCH_CUT, landed_versions, load_warehouse
from shelfwise.plans.marts import refresh_marts
from shelfwise.plans.transforms import process_entity
from shelfwise.schemas import SPECS
from shelfwise.sources.tables import Warehouse
from tests.conftest import canonical


def _files(spark, sf_dir, before):
    files = spark.read.parquet(f"{sf_dir}/landing_files.parquet")
    cut = F.lit(BATCH_CUT).cast("timestamp_ntz")
    return files.where(F.col("modified_at") < cut if before else F.col("modified_at") >= cut)


def _table(warehouse, entity):
    return canonical(warehouse.read(entity).collect())


def test_two_batches_then_rerun_changes_nothing(spark, small, tmp_path):
    versions = landed_versions(spark, small)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    root = str(tmp_path / "zones")
    load_warehouse(_files(spark, small, True), versions, root, warehouse)
    load_warehouse(_files(spark, small, False), versions, root, warehouse)
    after = {e: _table(warehouse, e) for e in SPECS}
    # Staged rows replace stored rows by key: the same as merging the two
    # batches' processed tables directly.
    from shelfwise.operators.merge import upsert
    from shelfwise.plans.load import batch_versions
    for entity, spec in SPECS.items():
        first = process_entity(spec, batch_versions(spark, small, entity, True))
        second = process_entity(spec, batch_versions(spark, small, entity, False))
        assert after[entity] == canonical(upsert(first, second, spec.key).collect())
    load_warehouse(_files(spark, small, False), versions, root, warehouse)
    assert {e: _table(warehouse, e) for e in SPECS} == after
    counts = {r.mart: r.row_count for r in
              refresh_marts(warehouse, Warehouse(spark, str(tmp_path / "marts"))).collect()}
    assert counts["popular_authors_review_count"] > 0


def test_missing_entity_and_stray_files_leave_tables_untouched(spark, small, tmp_path):
    versions = landed_versions(spark, small)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    root = str(tmp_path / "zones")
    load_warehouse(_files(spark, small, True), versions, root, warehouse)
    users_before = _table(warehouse, "users")
    second = _files(spark, small, False)
    no_users = second.where(~F.col("path").endswith("/user.csv"))
    out = {r.entity: r for r in
           load_warehouse(no_users, versions, root, warehouse, mode="replace").collect()}
    assert _table(warehouse, "users") == users_before
    assert out["users"].landed_rows == 0
    # Replace mode: the other tables hold exactly the second batch's latest rows.
    from shelfwise.plans.load import batch_versions
    reviews = process_entity(SPECS["reviews"], batch_versions(spark, small, "reviews", False))
    assert _table(warehouse, "reviews") == canonical(reviews.collect())


def test_load_from_landed_csv_files(spark, small, tmp_path):
    """Landed CSV files (written here from the small tables, one per landing
    file) load to the same warehouse as the landed tables."""
    import csv
    import os

    from shelfwise.plans.transforms import processed
    from shelfwise.sources.landing import read_landed_csv
    landing = tmp_path / "landing"
    files = spark.read.parquet(f"{small}/landing_files.parquet").collect()
    for entity, spec in SPECS.items():
        rows = spark.read.parquet(f"{small}/{spec.versions_table}.parquet").collect()
        for f in files:
            name = f.path.rsplit("/", 1)[-1]
            mine = [r for r in rows if r.file_id == f.file_id]
            if name != spec.file_name or not mine:
                continue
            target = landing / f.path
            os.makedirs(target.parent, exist_ok=True)
            with open(target, "w", newline="", encoding="utf-8") as fh:
                out = csv.writer(fh)
                cols = spec.landed_schema.fieldNames()
                out.writerow(cols)
                for r in mine:
                    out.writerow(["" if r[c] is None else
                                  r[c].isoformat(sep=" ") if hasattr(r[c], "isoformat") else r[c]
                                  for c in cols])
    (landing / "landing" / "notes.csv").write_text("x\n")  # a stray file, ignored
    listed, versions = read_landed_csv(spark, str(landing))
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    out = {r.entity: r for r in
           load_warehouse(listed, versions, str(tmp_path / "zones"), warehouse).collect()}
    for entity in SPECS:
        expected = processed(spark, small, entity)
        assert out[entity].warehouse_rows == expected.count()
        # Empty text reads back as null on this path, so compare the keys and versions.
        key = SPECS[entity].key
        got = warehouse.read(entity).select(key, "record_create_timestamp")
        assert canonical(got.collect()) == canonical(
            expected.select(key, "record_create_timestamp").collect())
