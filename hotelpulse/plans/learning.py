"""Learned reports: a praise/complaint classifier, rating anomalies, hotel regions.

All models are Spark ML pipelines over JVM-side features (hashed word
counts, vectors of aggregates), trained by distributed aggregations; no row
passes through Python.
"""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import tables, workspace
from hotelpulse.functions import parse
from hotelpulse.functions.text import StopWords
from hotelpulse.operators import series, stats

MIN_WORDS = 3
TEST_FROM = datetime.date(2023, 1, 1)
HASH_FEATURES = 1 << 18


# ---------------------------------------------------------------- sentiment

def text_examples(reviews: DataFrame, stop: StopWords, keep: tuple[str, ...] = ()) -> DataFrame:
    """One example per review text with at least MIN_WORDS words, labelled by its column.

    label 1.0 for Positive_Review, 0.0 for Negative_Review.
    """
    both = F.array(
        F.struct(F.lit(1.0).alias("label"), stop.words_of("Positive_Review").alias("words")),
        F.struct(F.lit(0.0).alias("label"), stop.words_of("Negative_Review").alias("words")),
    )
    examples = reviews.select(*keep, F.inline(both))
    return examples.where(F.size("words") >= MIN_WORDS)


def sentiment_pipeline() -> Pipeline:
    """Hashed word counts into a multinomial naive Bayes classifier.

    Naive Bayes trains in one aggregation pass over the examples (word
    counts per class), where an iterative optimizer would rescan them on
    every iteration; on held-out reviews it is as accurate here as logistic
    regression on TF-IDF features.
    """
    return Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
        ]
    )


def train_sentiment(reviews: DataFrame, stop: StopWords, test_from: datetime.date = TEST_FROM) -> tuple[PipelineModel | None, DataFrame]:
    """Train on texts dated before ``test_from``; return the model and a one-row evaluation.

    The texts are read twice: to fit, and to score and count all examples. Without a text to
    learn from there is no model and no accuracy.
    """
    dated = reviews.withColumn("d", parse.review_date()).where(F.col("d").isNotNull())
    examples = text_examples(dated, stop, keep=("d",))
    is_test = F.col("d") >= F.lit(test_from)
    learnable = not examples.where(~is_test).isEmpty()
    model = sentiment_pipeline().fit(examples.where(~is_test)) if learnable else None
    scored = model.transform(examples) if model else examples.withColumn("prediction", F.lit(None).cast("double"))
    right = (F.col("prediction") == F.col("label")).cast("double")
    counts = scored.agg(
        F.count_if(~is_test).alias("num_train"),
        F.count_if(is_test).alias("num_test"),
        F.avg(F.when(is_test, right)).alias("test_accuracy"),
    )
    evaluation = reviews.sparkSession.createDataFrame([tuple(counts.first())], "num_train bigint, num_test bigint, test_accuracy double")
    return model, evaluation


def model_path(spark: SparkSession, data_dir: str) -> str:
    return workspace.stable(spark, "sentiment_model", data_dir)


def sentiment_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate on later reviews and save the model for the scoring job."""
    reviews = tables.reviews(spark, data_dir)
    model, evaluation = train_sentiment(reviews, StopWords(tables.stop_words(spark, data_dir)))
    if model:
        model.write().overwrite().save(model_path(spark, data_dir))
    return evaluation


def load_or_train(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The saved model, trained first if there is none; None where there is nothing to learn from."""
    path = model_path(spark, data_dir)
    if not workspace.exists(spark, path):
        sentiment_model_job(spark, data_dir)
    return PipelineModel.load(path) if workspace.exists(spark, path) else None


def hotel_sentiment(reviews: DataFrame, stop: StopWords, model: PipelineModel | None) -> DataFrame:
    """Per named hotel: eligible texts and the share the model calls positive, NULL without a model."""
    examples = text_examples(reviews.where(F.col("Hotel_Name").isNotNull()), stop, keep=("Hotel_Name",))
    scored = model.transform(examples) if model else examples.withColumn("prediction", F.lit(None).cast("double"))
    return scored.groupBy("Hotel_Name").agg(
        F.count(F.lit(1)).alias("num_texts"), F.avg("prediction").alias("positive_share")
    )


def review_sentiment_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_or_train(spark, data_dir)
    return hotel_sentiment(tables.reviews(spark, data_dir), StopWords(tables.stop_words(spark, data_dir)), model)


# ---------------------------------------------------------------- rating anomalies

def rating_anomalies(
    reviews: DataFrame,
    baseline_months: int = 12,
    min_month: int = 5,
    min_baseline: int = 20,
    z_threshold: float = -3.0,
) -> DataFrame:
    """Hotel months whose mean score falls far below what a learned model expects.

    The model is a weighted linear regression of a hotel-month's mean score on
    the hotel's mean over its trailing ``baseline_months`` and the month of the
    year (winter scores run lower), fitted over every hotel-month that has a
    trailing month. Months with at least ``min_month`` scores and
    ``min_baseline`` trailing scores are then checked; one is
    anomalous when its residual, in units of the standard error of a mean of
    that many reviews (the hotel's own review-level spread), is below
    ``z_threshold``.
    """
    named = reviews.where(F.col("Hotel_Name").isNotNull())
    dated = named.select("Hotel_Name", parse.review_date().alias("d"), parse.score().alias("score")).where(
        F.col("d").isNotNull() & F.col("score").isNotNull()
    )
    months = (
        dated.groupBy("Hotel_Name", parse.month_start(F.col("d")).alias("period"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("score").alias("total"),
            F.sum(F.pow(F.col("score").cast("double"), 2)).alias("squares"),
        )
        .withColumn("midx", parse.month_index(F.col("period")))
    )
    months = workspace.stored(months, "rating_anomalies")  # small; fitted on, then scored
    w = series.months_back(["Hotel_Name"], "midx", -baseline_months, -1)
    framed = months.select(
        "Hotel_Name",
        "period",
        "n",
        stats.ratio_from(F.col("total"), F.col("n")).alias("month_avg"),
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("b_n"),
        F.sum("total").over(w).alias("b_total"),
        F.sum("squares").over(w).alias("b_squares"),
        (F.month("period") - 1).alias("moy"),
    )
    b_mean = stats.ratio_from(F.col("b_total"), F.col("b_n"))
    b_var = F.col("b_squares").cast("double") / F.col("b_n") - b_mean * b_mean
    history = framed.where(F.col("b_n") > 0).select(
        "*", b_mean.alias("baseline_avg"), F.sqrt(F.greatest(b_var, F.lit(0.01))).alias("spread")
    )
    out_cols = [
        "Hotel_Name",
        "period",
        F.col("n").alias("month_scored"),
        "month_avg",
        F.col("prediction").alias("expected_avg"),
        "baseline_avg",
        (F.col("month_avg") - F.col("prediction")).alias("residual"),
        "z_score",
    ]
    features = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["moy"], outputCols=["moy_vec"], dropLast=True),
            VectorAssembler(inputCols=["baseline_avg", "moy_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="month_avg", weightCol="n", regParam=0.0),
        ]
    )
    if history.limit(2).count() < 2:
        # nothing to learn from: no hotel month has an earlier month to compare with
        empty = history.withColumn("prediction", F.lit(None).cast("double")).withColumn("z_score", F.lit(None).cast("double"))
        return empty.where(F.lit(False)).select(*out_cols)
    fitted = features.fit(history).transform(
        history.where((F.col("n") >= min_month) & (F.col("b_n") >= min_baseline))
    )
    z = (F.col("month_avg") - F.col("prediction")) / (F.col("spread") / F.sqrt(F.col("n")))
    return fitted.withColumn("z_score", z).where(F.col("z_score") <= F.lit(z_threshold)).select(*out_cols)


def rating_anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_anomalies(tables.reviews(spark, data_dir))


# ---------------------------------------------------------------- hotel regions

def hotel_locations(reviews: DataFrame) -> DataFrame:
    """One row per hotel (name and address) with its coordinates and review count."""
    located = reviews.where(F.col("Hotel_Name").isNotNull()).select(
        "Hotel_Name", "Hotel_Address", parse.number("lat").alias("lat"), parse.number("lng").alias("lng")
    )
    return (
        located.groupBy("Hotel_Name", "Hotel_Address")
        .agg(F.count(F.lit(1)).alias("num_reviews"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
        .where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    )


def hotel_geo_clusters(
    reviews: DataFrame, k: int | None = None, seed: int = 7, parallelism: int = 4
) -> DataFrame:
    """Hotels grouped into regions by k-means on their coordinates.

    Points are placed on the unit sphere so distances do not depend on the
    longitude. With ``k`` unset, the k with the best silhouette is used, of 2
    to 10 and of ever wider steps up to the root of the number of hotels.
    """
    hotels = hotel_locations(reviews)
    lat_r, lng_r = F.radians("lat"), F.radians("lng")
    points = hotels.select(
        "*",
        (F.cos(lat_r) * F.cos(lng_r)).alias("x"),
        (F.cos(lat_r) * F.sin(lng_r)).alias("y"),
        F.sin(lat_r).alias("z"),
    )
    vectors = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(workspace.stored(points, "hotel_regions"))
    n_hotels = vectors.count()
    if n_hotels == 0:
        missing = {"cluster": "int", "center_lat": "double", "center_lng": "double", "cluster_hotels": "bigint"}
        return hotels.select("Hotel_Name", "Hotel_Address", "lat", "lng", "num_reviews", *[F.lit(None).cast(t).alias(c) for c, t in missing.items()])
    sizes = list(range(2, 11))
    while sizes[-1] * 1.4 <= n_hotels**0.5:
        sizes.append(int(sizes[-1] * 1.4))
    candidates = [k] if k else [c for c in sizes if c < n_hotels] or [1]
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction")

    def fit(c: int) -> tuple[float, int, KMeansModel]:
        model = KMeans(k=c, seed=seed, featuresCol="features", maxIter=20).fit(vectors)
        parted = sum(size > 0 for size in model.summary.clusterSizes) > 1
        score = evaluator.evaluate(model.transform(vectors)) if parted else -1.0  # hotels all in one place
        return score, -c, model

    # candidate fits are independent Spark jobs; running them from a few
    # driver threads overlaps their scheduling, as parallel model tuning does
    with ThreadPoolExecutor(max_workers=min(parallelism, len(candidates))) as pool:
        fitted = list(pool.map(fit, candidates))
    best = max(fitted, key=lambda f: (f[0], f[1]))
    best = (best[0], best[2])
    assigned = best[1].transform(vectors)
    result = assigned.select("Hotel_Name", "Hotel_Address", "lat", "lng", "num_reviews", F.col("prediction").cast("int").alias("cluster"))
    centers = result.groupBy("cluster").agg(
        F.avg("lat").alias("center_lat"), F.avg("lng").alias("center_lng"), F.count(F.lit(1)).alias("cluster_hotels")
    )
    out = result.join(centers, "cluster").select(
        "Hotel_Name", "Hotel_Address", "lat", "lng", "num_reviews", "cluster", "center_lat", "center_lng", "cluster_hotels"
    )
    return out


def hotel_geo_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_geo_clusters(tables.reviews(spark, data_dir))
