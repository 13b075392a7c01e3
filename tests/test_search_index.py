"""The stored search index answers as a search over the merged reviews does."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions.text import StopWords, word_counts
from hotelpulse.plans import search
from hotelpulse.sources import topic
from hotelpulse.streaming import jobs, merge, search_index
from tests import oracle


def test_index_answers_like_a_search_over_all_reviews(spark, odd):
    base = tempfile.mkdtemp(prefix="index-")
    messages, requests, stop = tables.messages(spark, odd), tables.search_requests(spark, odd), StopWords(tables.stop_words(spark, odd))
    requests = requests.unionByName(requests.withColumns({"request_id": F.col("request_id") + 1000, "terms": F.lit("ROOM!  breakfast")}))
    reviews = tables.reviews(spark, odd)
    search_index.create_index(reviews.limit(reviews.count() // 2), stop, f"{base}/index")
    for part in (messages.where("offset % 2 = 0"), messages):  # the first part comes again
        part.write.mode("append").parquet(f"{base}/topic")
        source = topic.read_topic_files(spark, f"{base}/topic", max_files_per_trigger=2)
        jobs.drain([search_index.start_index_updates(source, stop, f"{base}/index", f"{base}/cp")])
    got = search_index.search_index(spark, requests, stop, f"{base}/index")

    names = dict(zip(search_index.RESULT_COLUMNS, search.RESULT_COLUMNS))
    merged = merge.read_merged(spark, f"{base}/index").select(F.col("digest").alias("review_id"), *[F.col(a).alias(b) for a, b in names.items()])
    expected = search.search_reviews(merged, requests, stop)
    assert got.columns == ["request_id", "rank", "hits", *names] and got.count() > 100
    oracle.assert_same(oracle.rows(got), oracle.rows(expected))


def test_a_search_reads_only_the_parts_of_its_terms(spark, odd):
    base, stop = tempfile.mkdtemp(prefix="index-"), StopWords(tables.stop_words(spark, odd))
    search_index.create_index(tables.reviews(spark, odd), stop, base)
    one = spark.createDataFrame([(1, "breakfast")], "request_id bigint, terms string")
    plan = search_index.search_index(spark, one, stop, base)
    assert plan.count() == 20
    assert search_index.search_index(spark, one.where("terms is null"), stop, base).count() == 0


def test_words_are_counted_where_their_review_lies(spark):
    texts = [["b", "a", "b"], [], None, ["a"], ["c"] * 5 + ["a", "b"] * 2]
    counted = word_counts(spark.createDataFrame(list(enumerate(texts)), "row int, words array<string>"), "words")
    assert "Exchange" not in counted._jdf.queryExecution().toString()
    assert sorted(map(tuple, counted.collect())) == sorted((i, w, n) for i, t in enumerate(texts) for w, n in Counter(t or []).items())
