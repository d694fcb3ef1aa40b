import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators.merge import upsert
from shelfwise.schemas import USERS
from shelfwise.sources.csv import csv_append, csv_load_typed, csv_sink
from shelfwise.sources.tables import Warehouse
from tests.conftest import canonical

# Made-up values chosen to stress CSV quoting, not real user data.
TRICKY = ["plain", "comma, inside", 'quote " inside', "back\\slash", "line\nbreak",
          "crlf\r\nbreak", "blank\n\nline", "  edge spaces  ", "", None, "#not a comment"]


def _users(spark):
    rows = [(i, t, t, t, "p", "u", "i", "s", i % 2 == 0, dt.datetime(2024, 1, 1, 0, 0, 0, i))
            for i, t in enumerate(TRICKY)]
    return spark.createDataFrame(rows, USERS)


def test_csv_round_trip_keeps_text_nulls_and_microseconds(spark, tmp_path):
    df = _users(spark)
    path = str(tmp_path / "users_csv")
    csv_sink(df, path)
    back = csv_load_typed(spark, path, USERS)
    assert canonical(back.collect()) == canonical(df.collect())
    # An existing export is never overwritten in place.
    with pytest.raises(Exception):
        csv_sink(df.limit(2), path)
    # A new export version replaces the earlier one for readers once committed.
    exports = Warehouse(spark, str(tmp_path / "exports"))
    csv_sink(df, exports.new_version_path("users"))
    csv_sink(df.limit(2), exports.new_version_path("users"))
    assert csv_load_typed(spark, exports.path("users"), USERS).count() == 2


def test_csv_append_header_once_per_file_and_empty_batch(spark, tmp_path):
    df = _users(spark)
    path = str(tmp_path / "growing")
    csv_append(df.coalesce(1), path)
    csv_append(df.limit(0), path)
    csv_append(df.coalesce(1), path)
    files = sorted(glob.glob(os.path.join(path, "*.csv")))
    assert len(files) == 2
    for f in files:
        with open(f, encoding="utf-8") as fh:
            text = fh.read()
        assert text.startswith(",".join(USERS.fieldNames()) + "\n")
        assert text.count("user_id,user_name") == 1
    assert csv_load_typed(spark, path, USERS).count() == 2 * df.count()


def test_csv_load_typed_fails_on_malformed_line(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("user_id,user_name,user_display_name,location,profile_link,uri,"
                    "user_image_url,small_image_url,has_image,record_create_timestamp\n"
                    "x,a,b,c,d,e,f,g,True,2024-01-01 00:00:00.000000\n", encoding="utf-8")
    with pytest.raises(Exception):
        csv_load_typed(spark, str(path), USERS).collect()


def test_warehouse_versions_and_uncommitted_write(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    schema = "k long, v string"
    wh.replace("t", spark.createDataFrame([(1, "a")], schema))
    wh.upsert("t", spark.createDataFrame([(1, "b"), (2, "c")], schema), "k",
              spark.createDataFrame([], schema).schema)
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(1, "b"), (2, "c")]
    # A version folder without a commit marker (an interrupted write) is ignored.
    os.makedirs(tmp_path / "wh" / "t" / "v00000009-0123abcd")
    assert wh.current_version("t") == 2
    wh.append("t", spark.createDataFrame([(3, "d")], schema))
    assert wh.read("t").count() == 3


def test_list_landing_zone_reads_metadata(spark, tmp_path):
    from shelfwise.sources.landing import landing_manifest, list_landing_zone
    for name in ["author.csv", "notes.csv", "Reviews.csv"]:
        (tmp_path / "landing" / "2024-01-01").mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / "2024-01-01" / name).write_text("x\n")
    files = list_landing_zone(spark, str(tmp_path / "landing"))
    kept = landing_manifest(files).select("file_name", "entity").collect()
    assert [tuple(r) for r in kept] == [("author.csv", "authors")]
    assert files.where(F.col("size_bytes") == 2).count() == 3


def test_append_batches_one_folder_per_batch(spark, tmp_path):
    from shelfwise.plans.load import append_batches
    df = _users(spark).withColumn("batch", F.col("user_id") % 3)
    path = str(tmp_path / "batches")
    append_batches(df.where("batch < 2"), path, "batch")
    first = sorted(glob.glob(os.path.join(path, "batch=*", "*.csv")))
    before = {f: open(f, encoding="utf-8").read() for f in first}
    append_batches(df.where("batch = 2"), path, "batch")
    append_batches(df.limit(0), path, "batch")
    assert sorted(d for d in os.listdir(path) if d.startswith("batch=")) == [
        "batch=0", "batch=1", "batch=2"]
    for f, text in before.items():
        assert open(f, encoding="utf-8").read() == text
    for f in glob.glob(os.path.join(path, "batch=*", "*.csv")):
        text = open(f, encoding="utf-8").read()
        assert text.count("user_id,user_name") == 1 and "batch" not in text.split("\n")[0]
    back = csv_load_typed(spark, path, USERS).select(*USERS.fieldNames())
    assert canonical(back.collect()) == canonical(df.drop("batch").collect())


def test_typed_load_accepts_whole_second_timestamps(spark, tmp_path):
    path = tmp_path / "whole.csv"
    # Made-up row: a timestamp written without a fraction of a second.
    path.write_text("user_id,user_name,user_display_name,location,profile_link,uri,"
                    "user_image_url,small_image_url,has_image,record_create_timestamp\n"
                    "1,a,b,c,d,e,f,g,true,2024-01-01 10:00:00\n", encoding="utf-8")
    row = csv_load_typed(spark, str(path), USERS).first()
    assert row.record_create_timestamp == dt.datetime(2024, 1, 1, 10)


def test_csv_columns_are_bound_by_name(spark, tmp_path):
    df = _users(spark)
    path = str(tmp_path / "reordered")
    csv_sink(df.select(*reversed(df.columns)), path)
    back = csv_load_typed(spark, path, USERS)
    assert back.columns == USERS.fieldNames()
    assert sorted(map(str, back.collect())) == sorted(map(str, df.select(*USERS.fieldNames()).collect()))
    csv_sink(df.select(*df.columns[1:]), str(tmp_path / "short"))
    with pytest.raises(ValueError):
        csv_load_typed(spark, str(tmp_path / "short"), USERS)


def test_merges_write_their_own_rows_and_read_as_one_table(spark, tmp_path):
    wh, schema = Warehouse(spark, str(tmp_path / "wh")), StructType.fromDDL("k long, v string")

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), schema)

    expected = rows(*((i, "old") for i in range(5000)), (None, "no key"))
    wh.replace("t", expected)
    batches = [rows((1, "a"), (1, "a"), (9000, "new")), rows((None, "x"), (2, "b")), rows((1, "c"), (9000, "newer"))]
    for staged in batches:
        path = wh.upsert("t", staged, "k", schema)
        assert spark.read.parquet(path).count() == staged.count()
        expected = upsert(expected, staged, "k")
        assert canonical(wh.read("t").collect()) == canonical(expected.collect())
    # An interrupted merge doesn't count.
    os.makedirs(tmp_path / "wh" / "t" / "v00000009-0123abcd-by-k")
    assert canonical(wh.read("t").collect()) == canonical(expected.collect())
    # Appended rows replace nothing, though their key was merged before.
    wh.append("t", rows((1, "second")))
    assert canonical(wh.read("t").collect()) == canonical([*expected.collect(), (1, "second")])


def test_table_is_written_whole_once_merges_outgrow_it(spark, tmp_path):
    wh, schema = Warehouse(spark, str(tmp_path / "wh")), StructType.fromDDL("k long, v string")
    sizes = []
    for batch in range(4):
        path = wh.upsert("t", spark.createDataFrame([(batch, "v"), (99, str(batch))], schema), "k", schema)
        sizes.append(spark.read.parquet(path).count())
    # The first batch is the table, the second a merge of about its size, the third the whole table again.
    assert sizes == [2, 2, 4, 2]
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(0, "v"), (1, "v"), (2, "v"), (3, "v"), (99, "3")]
