"""Quality, cleaning, search and approximate reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions.text import explode_words
from hotelpulse.plans import approx, quality, search, words
from tests import oracle

CASES = [
    (quality.review_duplicates_job, quality.REVIEW_DUPLICATES_SQL, False),
    (quality.review_quality_report_job, quality.REVIEW_QUALITY_REPORT_SQL, False),
    (quality.clean_reviews_job, quality.CLEAN_REVIEWS_SQL, False),
    (quality.first_reviews_job, quality.FIRST_REVIEWS_SQL, True),
    (search.review_search_batch_job, search.REVIEW_SEARCH_BATCH_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, query, ordered):
    data_dir = request.getfixturevalue(folder)
    oracle.check(job(spark, data_dir), data_dir, query, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_top_keywords_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    est = {r.word: r["count"] for r in approx.approx_top_keywords_job(spark, data_dir).collect()}
    reviews, stop = words._load(spark, data_dir)
    counts = explode_words(reviews, "Positive_Review", stop).groupBy("word").count()
    exact = {r.word: r["count"] for r in counts.collect()}
    total = sum(exact.values())
    assert len(est) == min(20, len(exact))
    for w, c in est.items():
        assert abs(c - exact.get(w, 0)) <= 0.001 * total
    ranked = sorted(exact.values(), reverse=True)
    cut = ranked[min(20, len(ranked)) - 1]
    for w, c in exact.items():
        if c > cut + 0.002 * total:
            assert w in est


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_median_rank_error(spark, request, folder):
    from hotelpulse import tables
    from hotelpulse.functions import parse

    data_dir = request.getfixturevalue(folder)
    got = {r.Hotel_Name: (r.num_scored, r.median_score) for r in approx.approx_hotel_median_score_job(spark, data_dir).collect()}
    scores = (
        tables.reviews(spark, data_dir)
        .select("Hotel_Name", parse.number("Reviewer_Score").alias("s"))
        .where(F.col("s").isNotNull())
        .groupBy("Hotel_Name")
        .agg(F.sort_array(F.collect_list("s")).alias("v"))
        .collect()
    )
    by_hotel = {r.Hotel_Name: r.v for r in scores}
    for hotel, (m, med) in got.items():
        v = by_hotel.get(hotel, [])
        assert m == len(v)
        if m == 0:
            assert med is None
            continue
        ok = any(x == med and abs((i + 1) - m / 2) <= 0.01 * m + 1 for i, x in enumerate(v))
        assert ok, (hotel, med)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_words(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    est = {r.Hotel_Name: r.approx_distinct_words for r in approx.approx_distinct_words_per_hotel_job(spark, data_dir).collect()}
    exact = {r.Hotel_Name: r.distinct_words for r in words.hotel_vocabulary_size_job(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    within10 = 0
    for h, e in exact.items():
        a = est[h]
        if e == 0:
            assert a == 0
            within10 += 1
            continue
        assert abs(a - e) <= 0.3 * e
        within10 += abs(a - e) <= 0.1 * e
    assert within10 >= 0.95 * len(exact)


def test_search_with_heavy_ties_matches_brute_force(spark):
    import re

    from hotelpulse.functions.text import StopWords

    # made-up reviews: most hold "noise" once (a tie at the cut-off), a few twice, some none
    rows = []
    for i in range(240):
        hotel = None if i % 17 == 0 else f"Hotel {i % 9}"
        date = f"{1 + i % 12}/{1 + i % 27}/2022"
        pos = "quiet room" if i % 5 else "noise NOISE again"
        neg = "street noise" if i % 3 else None
        rows.append((hotel, date, pos, neg))
    rows += rows[:6]  # repeated reviews are separate results
    reviews = spark.createDataFrame(rows, "Hotel_Name string, Review_Date string, Positive_Review string, Negative_Review string")
    requests = spark.createDataFrame(
        [(1, "noise"), (2, "Street noise"), (3, "the"), (4, "quiet ROOM"), (4, "quiet ROOM")], "request_id long, terms string"
    )
    stop = StopWords(spark.createDataFrame([("the",)], "word string"))
    got = [tuple(r) for r in search.search_reviews(reviews, requests, stop).orderBy("request_id", "rank").collect()]

    def words(t):
        return [w for w in re.findall("[a-z0-9_]+", (t or "").lower()) if w != "the"]

    expected = []
    for rid, text in [(1, "noise"), (2, "Street noise"), (3, "the"), (4, "quiet ROOM")]:
        terms = set(words(text))
        if not terms:
            continue
        hits = []
        for r in rows:
            ws = words(r[2]) + words(r[3])
            if terms <= set(ws):
                hits.append((sum(ws.count(t) for t in terms), r))
        key = lambda h: (-h[0], *[(x is not None, x or "") for x in h[1]])
        for rank, (h, r) in enumerate(sorted(hits, key=key)[:20], start=1):
            expected.append((rid, rank, h, *r))
    assert got == expected


def test_only_repeated_reviews_are_moved_whole(spark):
    rows = [tuple(f"{c}{i % 7}" for c in range(17)) for i in range(9)] + [(None, "a", *"b" * 15), ("a", None, *"b" * 15)]
    reviews = spark.createDataFrame(rows, tables.REVIEW_SCHEMA)  # for all that Spark knows, these may be many
    found = quality.review_duplicates(reviews)
    assert sorted(map(tuple, found.collect())) == [(*row, 2) for row in sorted(rows[:2])]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
