"""Titles for users: a rating model of means, offsets and latent factors, and each user's best unrated titles.

A rating is predicted as the mean of all, plus an offset of the title and of the user, plus the
product of their latent factors. Offsets are shrunk toward 0 where there are few ratings;
alternating least squares learns the factors from what the offsets leave over.

No table of users by titles is ever built. Users stay spread over the tasks, which score pages
of the title catalog with one matrix product for many users and keep only the best few.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.ml import split_random
from cairn.plans.ratings import load_ratings, rated_titles, title_rating_stats, user_title_means
from cairn.session import checkpoint_root, cut_lineage, fresh_location
from cairn.sources.files import write_csv

RANK, ROUNDS, PENALTY = 8, 8, 0.5
# Ratings that an offset of 0 counts as, against the real ones.
SHRINKAGE = 10.0
# Titles that are sent to the tasks at once, at most, and scores that a task holds at once.
PAGE_TITLES, SCORES_AT_ONCE = 50_000, 1 << 22


class RatingModel(NamedTuple):
    """``users`` and ``titles`` have a number, an ``offset`` and ``factors`` for each id or name."""

    mean: float
    users: DataFrame
    titles: DataFrame


def numbered(values: DataFrame, name: str) -> DataFrame:
    """Number rows from 0 without gaps, in no particular order and without bringing them together in one task."""
    stored = cut_lineage(values).select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored.groupBy("part").agg(F.count("*").alias("n"), F.min("place").alias("first")).withColumn("before", F.coalesce(before, F.lit(0)))
    number = (F.col("place") - F.col("first") + F.col("before")).cast("int")
    return cut_lineage(stored.join(starts, "part").select(*values.columns, number.alias(name)))


def fit_ratings(means: DataFrame, rank: int = RANK, seed: int = 42) -> RatingModel:
    """Learn from one ``mean_rating`` per ``user_id`` and ``title``."""
    sc = means.sparkSession.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(checkpoint_root(means.sparkSession))
    mean = means.agg(F.avg("mean_rating")).first()[0] or 0.0
    left = (F.sum("left") / (F.count("*") + SHRINKAGE)).alias("offset")
    titles = numbered(means.withColumn("left", F.col("mean_rating") - mean).groupBy("title").agg(left), "title_no")
    rest = means.join(titles, "title").withColumn("left", F.col("mean_rating") - mean - F.col("offset")).drop("offset")
    users = numbered(rest.groupBy("user_id").agg(left), "user_no")
    rest = rest.join(users, "user_id").select("user_no", "title_no", (F.col("left") - F.col("offset")).cast("float").alias("left"))
    als = ALS(rank=rank, maxIter=ROUNDS, regParam=PENALTY, userCol="user_no", itemCol="title_no", ratingCol="left", seed=seed)
    factors = als.fit(rest)

    def with_factors(entries: DataFrame, found: DataFrame, number: str) -> DataFrame:
        none = F.array_repeat(F.lit(0.0).cast("float"), rank)
        joined = entries.join(found.select(F.col("id").alias(number), "features"), number, "left")
        return cut_lineage(joined.withColumn("factors", F.coalesce("features", none)).drop("features"))

    return RatingModel(mean, with_factors(users, factors.userFactors, "user_no"), with_factors(titles, factors.itemFactors, "title_no"))


def predict_ratings(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Add ``predicted_rating`` to pairs of ``user_id`` and ``title``. What the model hasn't seen has no offset and no factors."""
    users = model.users.select("user_id", F.col("offset").alias("user_offset"), F.col("factors").alias("user_factors"))
    titles = model.titles.select("title", F.col("offset").alias("title_offset"), F.col("factors").alias("title_factors"))
    joined = pairs.join(users, "user_id", "left").join(titles, "title", "left")
    products = F.zip_with("user_factors", "title_factors", lambda u, t: (u * t).cast("double"))
    product = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    parts = [F.coalesce(part, F.lit(0.0)) for part in (F.col("user_offset"), F.col("title_offset"), product)]
    return joined.select(*pairs.columns, (model.mean + parts[0] + parts[1] + parts[2]).alias("predicted_rating"))


def holdout_error(means: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """One row: ``n_test`` held-out ratings, and the root mean squared error on them of the model and of the plain mean of the rest."""
    parts = cut_lineage(split_random(means, ["user_id", "title"], test_size, seed, exact=True))
    train, test = parts.where("part = 'train'"), parts.where("part = 'test'")
    model = fit_ratings(train, seed=seed)
    error = [F.sqrt(F.avg((F.col("mean_rating") - guess) ** 2)) for guess in (F.col("predicted_rating"), F.lit(model.mean))]
    return predict_ratings(model, test).agg(F.count("*").alias("n_test"), error[0].alias("model_rmse"), error[1].alias("mean_rmse"))


def _best_of_page(titles: DataFrame, k: int):
    """A function that gives each of some users the k best titles of a page that the user hasn't rated."""
    page = titles.orderBy("title").toPandas()
    spark = titles.sparkSession
    numbers, offsets = page["title_no"].to_numpy(), page["offset"].to_numpy()
    shared = spark.sparkContext.broadcast((page["title"].to_numpy(), numbers, offsets, np.array(page["factors"].tolist(), float)))

    def best(batches):
        names, numbers, offsets, factors = shared.value
        place = np.full(numbers.max() + 1, -1)
        place[numbers] = np.arange(len(numbers))
        step = max(1, SCORES_AT_ONCE // len(names))
        for batch in batches:
            for at in range(0, len(batch), step):
                users = batch.slice(at, step)
                own = np.array(users["factors"].to_pylist(), float)
                scores = own @ factors.T + offsets + users["offset"].to_numpy()[:, None]
                found = []
                for i, rated in enumerate(users["rated"]):
                    seen = rated.values.to_numpy()
                    seen = place[seen[seen < len(place)]]
                    row = scores[i]
                    row[seen[seen >= 0]] = -np.inf
                    best = np.flatnonzero(row >= np.partition(row, -k)[-k]) if len(row) > k else np.arange(len(row))
                    # Titles are in order, so that a stable sort leaves ties in theirs.
                    best = best[np.argsort(-row[best], kind="stable")][:k]
                    best = best[row[best] > -np.inf]
                    found.append((np.full(len(best), i), best, row[best]))
                user, title, score = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [users["user_id"].take(pa.array(user)), pa.array(names[title], pa.string()), pa.array(score)], ["user_id", "title", "score"]
                )

    return best


def recommend_titles(joined: DataFrame, k: int = 10, min_ratings: int = 100, out_dir: str | None = None) -> DataFrame:
    """For every user the k titles with the highest predicted rating, among those with more than
    ``min_ratings`` ratings that the user never rated: ``user_id``, ``rank``, ``title``, ``predicted_rating``.

    ``joined`` has one row per rating, with ``user_id``, ``title`` and ``rating``. Ties go to
    the title that comes first. A user who has rated all candidates gets no row. With
    ``out_dir``, the error on held-out ratings is written there as CSV, beside that of the plain mean.
    """
    means = cut_lineage(user_title_means(joined).select("user_id", "title", "mean_rating"))
    if out_dir:
        write_csv(holdout_error(means), f"{out_dir}/holdout_error")
    model = fit_ratings(means)
    popular = title_rating_stats(joined).where(F.col("num_ratings") > min_ratings).select("title")
    candidates = cut_lineage(numbered(popular, "place").join(model.titles, "title"))
    rated = means.join(model.titles.select("title", "title_no"), "title").groupBy("user_id").agg(F.collect_list("title_no").alias("rated"))
    users = cut_lineage(model.users.join(rated, "user_id").select("user_id", "offset", "factors", "rated"))
    found = means.sparkSession.createDataFrame([], "user_id bigint, title string, score double")
    for start in range(0, candidates.count(), PAGE_TITLES):
        page = candidates.where(F.col("place").between(start, start + PAGE_TITLES - 1))
        found = found.union(users.mapInArrow(_best_of_page(page, k), "user_id bigint, title string, score double"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "title"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "title", (F.col("score") + model.mean).alias("predicted_rating"))


def recommend_titles_for_users_query(spark: SparkSession, root: str) -> DataFrame:
    joined = rated_titles(*load_ratings(spark, root))
    return recommend_titles(joined, out_dir=fresh_location(spark, "title-recommendations"))
