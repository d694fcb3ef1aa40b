"""Landed CSV files with their columns in another order, without a column, or with a bad value."""

import os

import pytest

from shelfwise.schemas import AUTHORS
from shelfwise.sources.csv import bind_by_name, text_schema

HEADER = "author_id,name,role,profile_url,average_rating,rating_count,text_review_count,record_create_timestamp\n"
USUAL = HEADER + '1,"Ann\nLee",editor,u,4.5,3,2,2024-01-01 00:00:00\n'
REORDERED = "name,author_id,record_create_timestamp,role,profile_url,average_rating,rating_count,text_review_count\nBo,2,2024-01-02 00:00:00.5,,u,3.0,1,1\n"


def land(folder, *texts):
    for i, text in enumerate(texts):
        os.makedirs(f"{folder}/{i}/x")
        with open(f"{folder}/{i}/x/author.csv", "w") as file:
            file.write(text)
    return str(folder)


def test_rows_stay_where_they_are_to_meet_their_header(spark, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = (spark.read.schema(text_schema(AUTHORS)).option("recursiveFileLookup", "true").csv(land(tmp_path, USUAL))
                .selectExpr("*", "xxhash64(_metadata.file_path) AS file_id"))
        plan = bind_by_name(read, AUTHORS)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
