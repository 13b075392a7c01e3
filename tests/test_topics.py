"""Complaint topics on made-up complaints about three subjects."""

from __future__ import annotations

import random

import pytest

from hotelpulse.functions.text import StopWords
from hotelpulse.plans import topics

SUBJECTS = {
    "noise": ["noise", "street", "loud", "party", "sleep"],
    "dirt": ["dirty", "stain", "dust", "smell", "mould"],
    "staff": ["rude", "queue", "desk", "ignored", "slow"],
}


def test_topics_separate_the_subjects(spark):
    draw = random.Random(1)
    rows = [(hotel, " ".join(draw.choices(own, k=8))) for hotel, own in SUBJECTS.items() for _ in range(200)]
    reviews = spark.createDataFrame(rows + [("noise", None), ("empty", ""), ("noise", "the the")], "Hotel_Name string, Negative_Review string")
    stop = StopWords(spark.createDataFrame([("the",)], "word string"))
    found = topics.complaint_topics(reviews, stop, topics=3, described_by=5)
    assert "UDF" not in found._jdf.queryExecution().toString()  # texts are weighed once, before the figures
    got = found.collect()
    assert {r.Hotel_Name for r in got} == set(SUBJECTS) and len(got) == 9
    for hotel, own in SUBJECTS.items():
        mine = [r for r in got if r.Hotel_Name == hotel]
        assert sum(r.num_reviews for r in mine) == 200 and sum(r.share for r in mine) == pytest.approx(1)
        main = max(mine, key=lambda r: r.share)
        assert set(main.words) == set(own) and main.num_reviews > 190
    assert topics.complaint_topics(reviews.limit(0), stop).count() == 0
