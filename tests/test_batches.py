"""Appended batches: their order and number of files."""

from pathlib import Path

from shelfwise.plans.load import append_batches, landing_order


def test_batches_lie_in_landing_order_with_a_header_in_each_file(spark, tmp_path):
    files = spark.sql("SELECT * FROM VALUES (10L, timestamp_ntz'2024-01-02 00:00:00'), (9L, timestamp_ntz'2024-01-02 00:00:00'), "
                      "(1L, timestamp_ntz'2024-03-01 00:00:00.5'), (2L, timestamp_ntz'2024-03-01 00:00:00'), (3L, timestamp_ntz'2024-01-01 00:00:00') "
                      "AS t(file_id, modified_at)")
    rows = spark.range(400, numPartitions=8).selectExpr("id", "element_at(array(1L, 2L, 9L, 10L), cast(id % 4 + 1 AS int)) AS file_id")
    append_batches(rows.join(landing_order(files), "file_id"), str(tmp_path / "out"), "batch")
    folders = sorted((tmp_path / "out").glob("batch=*"))
    assert [int(f.name.rsplit("-", 1)[1]) for f in folders] == [9, 10, 2, 1]
    written = [list(Path(f).glob("*.csv")) for f in folders]
    assert [len(w) for w in written] == [1, 1, 1, 1]
    assert all(w[0].read_text().splitlines()[0] == "file_id,id" and len(w[0].read_text().splitlines()) == 101 for w in written)
