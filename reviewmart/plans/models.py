"""Learned jobs on Spark ML: a star-rating model of review text, business
recommendations and geographic clusters of businesses.

All run as distributed Spark ML pipelines: features are hashed (no
vocabulary is collected to the driver), and training aggregates gradients or
centre sums across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart.operators.reviews import latest_versions
from reviewmart.sources import read_source

HOLDOUT_SHARE = 0.2


def holdout_flag(key: str, share: float = HOLDOUT_SHARE):
    """Deterministic train/holdout split by a hash of the key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(1000)) < int(share * 1000)


def star_model_pipeline(num_features: int = 1 << 18, smoothing: float = 0.01) -> Pipeline:
    """Letter-run tokens -> hashed term counts -> multinomial naive Bayes over
    the star classes. Training is a single aggregation pass over the data,
    which keeps it linear in the number of reviews. Most words are rare, so a
    large ``smoothing`` would drown the few that tell."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def score_stars(rated: DataFrame, reviews: DataFrame) -> DataFrame:
    """Learn stars from the texts of ``rated`` rows, and predict them for every row
    of ``rated`` and ``reviews``.

    About a fifth of the rated rows, by a hash of their id, are held out of
    training. Predictions follow from the text alone. Without any rated row to
    learn from, all are 3."""
    text = F.coalesce("text", F.lit("")).alias("text")
    held_out = F.col("stars").isNotNull() & holdout_flag("review_id")
    past = rated.select(F.lit("past_review").alias("source"), "review_id", text, "stars", held_out.alias("held_out"))
    new = reviews.select(F.lit("review").alias("source"), "review_id", text, F.lit(False).alias("held_out"))
    training = past.where("stars is not null and not held_out").withColumn("label", F.round("stars") - 1)
    everything = past.drop("stars").unionByName(new)
    if training.isEmpty():
        return everything.select("source", "review_id", F.lit(3.0).alias("predicted"), "held_out")
    scored = star_model_pipeline().fit(training).transform(everything)
    return scored.select("source", "review_id", (F.col("prediction") + 1).alias("predicted"), "held_out")


def review_star_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted stars for all reviews, learned from the rated ones of an older site."""
    return score_stars(read_source(spark, source_dir, "past_review"), read_source(spark, source_dir, "review"))


def recommend(ratings: DataFrame, k: int = 10, rank: int = 4, seed: int = 11) -> DataFrame:
    """For each user the ``k`` businesses they are likeliest to review next.

    ``ratings`` has ``user_id``, ``business_id`` and ``stars``, one row for each pair.
    A matrix factorisation learns from who reviewed what: a review counts as a
    sign of interest, a stronger one the better its stars. Spark scores users and
    businesses in blocks and keeps the best of each. Businesses that a user has
    reviewed are left out. Returns ``user_id``, ``rank`` from 1 on, ``business_id``
    and ``score``."""
    users, businesses = (_numbered(ratings, c) for c in ("user_id", "business_id"))
    pairs = ratings.join(users, "user_id").join(businesses, "business_id").select(
        "user", "business", (1 + F.coalesce("stars", F.lit(3.0)) / 5).cast("float").alias("interest")
    ).checkpoint()
    als = ALS(
        userCol="user", itemCol="business", ratingCol="interest", rank=rank, regParam=1.0, alpha=1.0, implicitPrefs=True,
        maxIter=10, seed=seed, checkpointInterval=2, coldStartStrategy="drop",
    )
    new = _candidates(als.fit(pairs), pairs, k).join(pairs.select("user", "business"), ["user", "business"], "left_anti")
    order = Window.partitionBy("user").orderBy(F.desc("rating"), "business")
    best = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(users, "user").join(businesses, "business").select(
        "user_id", "rank", "business_id", F.col("rating").cast("double").alias("score")
    )


def _candidates(model: ALSModel, pairs: DataFrame, k: int) -> DataFrame:
    """For each user the best businesses, reviewed ones included, and so many that ``k``
    new ones are among them.

    That takes as many more as the user has reviews. Users are served in groups of
    similar activity, so all candidates together grow with the users and reviews, not
    with the reviews of the most active user."""
    level = F.ceil(F.log(4.0, F.count(F.lit(1)))).cast("int").alias("level")
    activity = pairs.groupBy("user").agg(level).checkpoint()
    levels = [row.level for row in activity.select("level").distinct().collect()]
    found = [model.recommendForUserSubset(activity.where(F.col("level") == n), k + 4**n) for n in sorted(levels)]
    none = pairs.sparkSession.createDataFrame([], "user int, recommendations array<struct<business int, rating float>>")
    return reduce(DataFrame.unionByName, found, none).select("user", F.inline("recommendations"))


def _numbered(rows: DataFrame, column: str) -> DataFrame:
    """Each distinct value with a number from 0 on, counted within and then across tasks."""
    values = rows.select(column).distinct().withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = values.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("_part", before.alias("_before"))
    number = (F.col("_before") + place).cast("int").alias(column.removesuffix("_id"))
    return values.join(F.broadcast(sizes), part == F.col("_part")).select(column, number)


def business_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten businesses for each reviewer that they haven't reviewed, by what others
    with similar tastes reviewed. Only known businesses and reviewers take part."""
    reviews = latest_versions(read_source(spark, source_dir, "review"))
    ratings = reviews.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
    for name, key in (("reviewer", "user_id"), ("business", "business_id")):
        ratings = ratings.join(read_source(spark, source_dir, name).select(key), key, "left_semi")
    return recommend(ratings)


def business_location_clusters(spark: SparkSession, source_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means areas of businesses by latitude and longitude: business_id,
    cluster and the cluster's centre. Businesses without coordinates keep a
    row with NULL cluster."""
    business = read_source(spark, source_dir, "business").select("business_id", "latitude", "longitude")
    located = business.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(located)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(features)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_latitude double, center_longitude double",
    )
    assigned = model.transform(features).select("business_id", F.col("cluster").cast("int"))
    return business.select("business_id").join(assigned, "business_id", "left").join(
        centres, "cluster", "left"
    ).select("business_id", "cluster", "center_latitude", "center_longitude")
