"""Fields of the topic against a plain walk through each message; the archive and its days."""

from __future__ import annotations

import datetime
import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.plans import scores
from hotelpulse.sources import topic
from hotelpulse.streaming import history, jobs
from tests import oracle


def _walk(value, path: str, out: set) -> None:
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    if path:
        out.add((path, names.get(type(value), "nan" if value != value else "number")))
    if isinstance(value, dict):
        for key, inner in value.items():
            _walk(inner, f"{path}.{key}" if path else key, out)
    elif isinstance(value, list):
        for inner in value:
            _walk(inner, f"{path}[]", out)


def _plain_fields(values: list[str]) -> Counter:
    counts: Counter = Counter()
    for value in values:
        try:
            record = json.JSONDecoder().raw_decode((value or "").lstrip())[0]
        except ValueError:
            continue
        if isinstance(record, dict):
            out: set = set()
            _walk(record, "", out)
            counts.update(out)
    return counts


def test_archive_is_exact_and_days_add_up(spark, odd):
    base = tempfile.mkdtemp(prefix="archive-")
    messages = tables.messages(spark, odd)
    for rest in range(2):
        messages.where(F.pmod("offset", F.lit(2)) == rest).write.mode("append").parquet(f"{base}/topic")
        jobs.drain([history.start_archive(topic.read_topic_files(spark, f"{base}/topic"), f"{base}/archive", f"{base}/cp")])
    decoded, archive = jobs.decode(messages).drop("partition", "offset"), history.read_archive(spark, f"{base}/archive")
    oracle.assert_same(oracle.rows(archive), oracle.rows(decoded))
    got = history.daily_hotel_scores(archive).collect()
    days = sorted({r.day for r in got})
    for day in (days[0], days[len(days) // 2], days[-1]):
        upto = decoded.where(F.col("timestamp") < F.lit(datetime.datetime.combine(day, datetime.time()) + datetime.timedelta(days=1)))
        expected = [tuple(r) for r in scores.hotel_score_table(upto).select("Hotel_Name", "avg_score", "num_reviews").collect()]
        oracle.assert_same([(r.Hotel_Name, r.avg_score, r.num_reviews) for r in got if r.day == day], expected)
