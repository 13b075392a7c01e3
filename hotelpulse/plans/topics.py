"""The recurring subjects of complaints, learned from the negative texts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import tables, workspace
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import words

VOCABULARY = 1 << 14
RESULT = "Hotel_Name string, topic int, words array<string>, num_reviews bigint, share double"


def complaint_topics(reviews: DataFrame, stop: StopWords, topics: int = 8, described_by: int = 8, seed: int = 7) -> DataFrame:
    """How much each hotel's complaints are about each of ``topics`` subjects.

    A latent Dirichlet allocation over all negative texts finds the subjects. ``words`` are those
    that describe a subject best, ``num_reviews`` the hotel's texts mainly about it, and ``share``
    its mean weight in the hotel's texts. Texts without words, or with none of the vocabulary, take no part; without any text the
    result is empty. The model holds one weight for each subject and word of a vocabulary of
    ``VOCABULARY`` words, whatever the number of reviews.
    """
    spark = reviews.sparkSession
    texts = reviews.select("Hotel_Name", stop.words_of(words.NEGATIVE).alias("words")).where(F.size("words") > 0)
    texts = workspace.stored(texts, "complaint_topics")
    if texts.isEmpty():
        return spark.createDataFrame([], RESULT)
    vocabulary = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY).fit(texts)
    counted = vocabulary.transform(texts).select("Hotel_Name", "features").persist(StorageLevel.MEMORY_AND_DISK)  # read in every pass
    model = LDA(k=topics, seed=seed, maxIter=40, optimizer="online").fit(counted)
    described = spark.createDataFrame(
        [(r.topic, [vocabulary.vocabulary[i] for i in r.termIndices]) for r in model.describeTopics(described_by).collect()],
        "topic int, words array<string>",
    )
    weights = model.transform(counted).select("Hotel_Name", vector_to_array("topicDistribution").alias("weights"))
    weights = workspace.stored(weights, "complaint_topics")  # else each use below would weigh every text again
    counted.unpersist()
    weights = weights.where(F.array_max("weights") > 0)  # others have no word of the vocabulary
    per_hotel = (
        weights.select("Hotel_Name", F.array_position("weights", F.array_max("weights")).alias("main"), F.posexplode("weights").alias("topic", "weight"))
        .groupBy("Hotel_Name", "topic")
        .agg(F.count_if(F.col("main") == F.col("topic") + 1).alias("num_reviews"), F.avg("weight").alias("share"))
    )
    return per_hotel.join(F.broadcast(described), "topic").select("Hotel_Name", "topic", "words", "num_reviews", "share")


def complaint_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_topics(tables.reviews(spark, data_dir), StopWords(tables.stop_words(spark, data_dir)))
