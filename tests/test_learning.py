"""Learned reports: held-out accuracy, agreement, anomalies and regions."""

from __future__ import annotations

from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import learning


def test_sentiment_holds_out_later_reviews(spark, sf001):
    row = learning.sentiment_model_job(spark, sf001).first()
    assert row.num_train > 0 and row.num_test > 0
    assert row.test_accuracy >= 0.8


def test_scoring_agrees_with_columns(spark, sf001):
    model = learning.load_or_train(spark, sf001)
    reviews = tables.reviews(spark, sf001)
    stop = StopWords(tables.stop_words(spark, sf001))
    named = reviews.where(F.col("Hotel_Name").isNotNull())
    agree = model.transform(learning.text_examples(named, stop)).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))
    ).first()[0]
    assert agree >= 0.8
    per_hotel = learning.review_sentiment_scoring_job(spark, sf001)
    total = per_hotel.agg(F.sum("num_texts")).first()[0]
    assert total == learning.text_examples(named, stop).count()
    assert per_hotel.where((F.col("positive_share") < 0) | (F.col("positive_share") > 1)).count() == 0


def test_anomalies_are_drops(spark, sf001):
    found = learning.rating_anomaly_detection_job(spark, sf001)
    assert found.where(F.col("residual") >= 0).count() == 0


def test_geo_clusters_cover_located_hotels(spark, odd):
    clusters = learning.hotel_geo_clusters_job(spark, odd)
    hotels = learning.hotel_locations(tables.reviews(spark, odd))
    assert clusters.count() == hotels.count()
    assert clusters.where(F.col("cluster").isNull()).count() == 0
    # hotels of one city share a cluster: mean distance to the own center is small
    spread = clusters.agg(F.avg(F.abs(F.col("lat") - F.col("center_lat")) + F.abs(F.col("lng") - F.col("center_lng")))).first()[0]
    assert spread < 2.0


def test_reports_without_reviews_keep_their_columns(spark, sf001):
    reviews, stop = tables.reviews(spark, sf001), StopWords(tables.stop_words(spark, sf001))
    none = reviews.limit(0)
    model, evaluation = learning.train_sentiment(none, stop)
    assert model is None and tuple(evaluation.first()) == (0, 0, None)
    assert learning.hotel_sentiment(reviews, stop, None).where("positive_share is not null").count() == 0
    assert learning.hotel_geo_clusters(none).dtypes == learning.hotel_geo_clusters(reviews, k=2).dtypes
