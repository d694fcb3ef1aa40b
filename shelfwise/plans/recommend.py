"""Learned book recommendations: a matrix-factorisation rating model.

Training pairs are processed reviews with a user, a book and a rating; a
(user, book) pair rated several times uses its mean.  The model is the
global mean rating plus Spark ML's alternating least squares (ALS) factors
fitted to the centred ratings, so a prediction is ``mean + user . book``.
Quality is measured on a random held-out tenth of the pairs against
predicting each book's training mean (global mean for unseen books); users
or books unseen in training get the global mean.

Recommendations: for every training user, the ten books they have not rated
with the highest predicted rating (ties by book id).  The ranking is ALS's
blocked top-k search over the factors.  To leave out books the user already
rated without a cap that could lose recommendations, each user asks for
``10 + (books they rated)`` candidates: users are split into tiers by how
many books they rated and each tier asks for its own maximum, so one heavy
reviewer does not raise the candidate count of everyone else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.transforms import processed
from shelfwise.session import run_dir

TOP_N = 10


def training_pairs(reviews: DataFrame) -> DataFrame:
    """(user_id, book_id, rating): the mean rating of each rated pair."""
    return (reviews.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()
                          & F.col("review_rating").isNotNull())
            .groupBy("user_id", "book_id").agg(F.avg("review_rating").alias("rating")))


def dense_index(values: DataFrame, column: str, index: str) -> DataFrame:
    """Number the distinct non-null values of ``column`` 0..n-1 as ``index``.

    Numbers are row numbers within each partition of the distinct values plus
    that partition's offset; only one count per partition reaches the
    driver, so no task or driver ever holds all values.  The partitions are
    written once: every use then sees the same numbers, however Spark deals
    out the work.
    """
    spark = values.sparkSession
    path = run_dir(spark, "id-index")
    distinct = (values.select(column).where(F.col(column).isNotNull()).distinct()
                .withColumn("_part", F.spark_partition_id()))
    (distinct.withColumn("_row", F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1)
     .write.parquet(path))
    numbered = spark.read.parquet(path)
    counts = sorted((r["_part"], r["count"]) for r in numbered.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, count in counts:
        offsets.append((part, total))
        total += count
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    return (numbered.join(F.broadcast(offset_df), "_part")  # one row per partition
            .select(column, (F.col("_offset") + F.col("_row")).cast("int").alias(index)))


class RatingModel:
    """Global mean plus ALS factors of the centred ratings.

    ALS needs integer ids, so users and books are renumbered densely first
    (``dense_index``) and mapped back in every result.
    """

    def __init__(self, mean: float, als: ALSModel, user_index: DataFrame, book_index: DataFrame):
        self.mean, self.als = mean, als
        self.user_index, self.book_index = user_index, book_index

    @classmethod
    def fit(cls, pairs: DataFrame, rank: int = 4, reg: float = 0.5, max_iter: int = 10,
            seed: int = 7) -> "RatingModel":
        mean = pairs.agg(F.avg("rating")).first()[0]
        model = cls(mean, None, dense_index(pairs, "user_id", "_user"),
                    dense_index(pairs, "book_id", "_book"))
        als = ALS(userCol="_user", itemCol="_book", ratingCol="centred", rank=rank,
                  regParam=reg, maxIter=max_iter, seed=seed, coldStartStrategy="nan")
        model.als = als.fit(model._to_ids(pairs).withColumn(
            "centred", F.col("rating") - F.lit(mean)))
        return model

    def _to_ids(self, df: DataFrame) -> DataFrame:
        """Add the ALS ids ``_user`` and ``_book`` (-1 for ids the model never saw)."""
        for column, index, name in (("user_id", self.user_index, "_user"),
                                    ("book_id", self.book_index, "_book")):
            if column in df.columns:
                df = (df.join(index, column, "left")
                      .withColumn(name, F.coalesce(F.col(name), F.lit(-1))))
        return df

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``; unseen users or books get the global mean."""
        factor = F.col("prediction")
        return (self.als.transform(self._to_ids(pairs)).drop("_user", "_book")
                .withColumn("prediction",
                            F.lit(self.mean) + F.when(F.isnan(factor), 0.0).otherwise(factor)))

    def recommend_for(self, users: DataFrame, k: int) -> DataFrame:
        """(user_id, book_id, predicted_rating) of each user's ``k`` best books."""
        recs = (self.als.recommendForUserSubset(self._to_ids(users).select("_user"), k)
                .select("_user", F.explode("recommendations").alias("r"))
                .select("_user", F.col("r._book").alias("_book"),
                        (F.lit(self.mean) + F.col("r.rating")).alias("predicted_rating")))
        return recs.join(self.user_index, "_user").join(self.book_index, "_book").drop("_user", "_book")

    def save(self, path: str) -> None:
        self.als.write().save(f"{path}/als")
        spark = self.als.userFactors.sparkSession
        spark.createDataFrame([(self.mean,)], "global_mean double").write.parquet(
            f"{path}/global_mean")
        for name, index in (("user_index", self.user_index), ("book_index", self.book_index)):
            index.write.parquet(f"{path}/{name}")


def holdout_report(pairs: DataFrame, seed: int = 11, **fit_args) -> DataFrame:
    """RMSE on a held-out 10% of pairs: model against book-mean baseline.

    A hash of user, book and seed picks the pairs, so reruns hold out the same.
    """
    held_out = F.pmod(F.xxhash64("user_id", "book_id", F.lit(seed)), F.lit(10)) == 0
    train, test = pairs.where(~held_out), pairs.where(held_out)
    model = RatingModel.fit(train, **fit_args)
    book_mean = train.groupBy("book_id").agg(F.avg("rating").alias("book_mean"))
    scored = (model.predict(test).join(book_mean, "book_id", "left")
              .withColumn("baseline", F.coalesce("book_mean", F.lit(model.mean))))
    return scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("baseline") - F.col("rating")) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("held_out_pairs"))


def recommend_unrated(model: RatingModel, pairs: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` unrated books per training user, ranked by predicted rating.

    Users are served in tiers by how many books they rated, each tier reaching
    twice as far as the one before, so nobody needs more than about twice the
    candidates that their own rated books call for.
    """
    rated = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("rated"))
    max_rated = rated.agg(F.max("rated")).first()[0] or 0
    bounds = [0, n]
    while bounds[-1] < max_rated:
        bounds.append(2 * bounds[-1])
    parts = []
    for low, high in zip(bounds, bounds[1:]):
        users = rated.where((F.col("rated") > low) & (F.col("rated") <= high)).select("user_id")
        # Enough candidates to leave n after removing every book the user rated.
        parts.append(model.recommend_for(users, n + high))
    candidates = reduce(DataFrame.unionByName, parts)
    unrated = candidates.join(pairs.select("user_id", "book_id"), ["user_id", "book_id"],
                              "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc("predicted_rating"), F.asc("book_id"))
    return (unrated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("user_id", F.col("rank").cast("int"), "book_id",
                    F.col("predicted_rating").cast("double")))


def learned_book_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, save the model and its held-out report, write the recommendations."""
    root = run_dir(spark, "learned_book_recommendations")
    pairs_path = f"{root}/training_pairs"
    training_pairs(processed(spark, source_dir, "reviews")).write.parquet(
        pairs_path)
    pairs = spark.read.parquet(pairs_path)
    holdout_report(pairs).write.parquet(f"{root}/holdout_report")
    model = RatingModel.fit(pairs)
    model.save(f"{root}/model")
    recommend_unrated(model, pairs).write.parquet(f"{root}/recommendations")
    return spark.read.parquet(f"{root}/recommendations")
