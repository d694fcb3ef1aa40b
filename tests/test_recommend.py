from pyspark.sql import functions as F

from shelfwise.plans.recommend import (RatingModel, dense_index, holdout_report, recommend_unrated,
                                       training_pairs)
from shelfwise.plans.transforms import processed


def test_recommendations_skip_rated_books_and_rank_by_prediction(spark, medium):
    pairs = training_pairs(processed(spark, medium, "reviews")).cache()
    model = RatingModel.fit(pairs)
    recs = recommend_unrated(model, pairs).cache()
    assert recs.join(pairs, ["user_id", "book_id"], "left_semi").count() == 0
    assert recs.groupBy("user_id", "book_id").count().where(F.col("count") > 1).count() == 0
    users = pairs.select("user_id").distinct().count()
    books = pairs.select("book_id").distinct().count()
    rated = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("rated"))
    per_user = (recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("last"))
                .join(rated, "user_id").collect())
    assert len(per_user) == users
    assert all(r.n == r["last"] == min(10, books - r.rated) for r in per_user)
    rows = sorted(recs.collect(), key=lambda r: (r.user_id, r.rank))
    for a, b in zip(rows, rows[1:]):
        if a.user_id == b.user_id:
            assert a.predicted_rating >= b.predicted_rating
    # The model's own prediction agrees with the ranked score.
    scored = model.predict(recs.select("user_id", "book_id", "predicted_rating").limit(20))
    for r in scored.collect():
        assert abs(r.prediction - r.predicted_rating) < 1e-4


def test_model_beats_book_mean_on_held_out_pairs(spark, medium):
    report = holdout_report(training_pairs(processed(spark, medium, "reviews"))).first()
    assert report.held_out_pairs > 0
    assert report.model_rmse < report.baseline_rmse


def test_ids_keep_their_numbers_when_partitions_are_coalesced_otherwise(spark):
    index = dense_index(spark.range(20_000).select((F.col("id") * 10 ** 9).alias("id")), "id", "n")
    try:
        for size in ("1", "64m"):
            spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
            assert index.agg(F.count_distinct("n"), F.max("n")).first()[:] == (20_000, 19_999)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_large_ids_are_renumbered_and_mapped_back(spark, small):
    # The small tables' pairs with ids shifted past the integer range (made up).
    pairs = training_pairs(processed(spark, small, "reviews")).select(
        (F.col("user_id") + 10 ** 12).alias("user_id"),
        (F.col("book_id") + 10 ** 11).alias("book_id"), "rating").cache()
    model = RatingModel.fit(pairs)
    assert model.user_index is not None and model.book_index is not None
    idx = model.user_index.agg(F.min("_user"), F.max("_user"), F.count(F.lit(1))).first()
    assert (idx[0], idx[1]) == (0, idx[2] - 1)
    recs = recommend_unrated(model, pairs)
    assert recs.join(pairs, ["user_id", "book_id"], "left_semi").count() == 0
    assert recs.where(F.col("book_id") < 10 ** 11).count() == 0
    assert recs.select("user_id").distinct().count() == pairs.select("user_id").distinct().count()
    scored = model.predict(pairs.limit(5)).collect()
    assert all(r.prediction == r.prediction for r in scored)
