"""Satisfaction alerts against a plain walk through each hotel's records, over batches, late records and a restart."""

from __future__ import annotations

import datetime
import json
import os
import random
import tempfile
from collections import defaultdict
from fractions import Fraction

import pytest

from hotelpulse import tables
from hotelpulse.sources import topic
from hotelpulse.streaming import alerts, jobs
from tests import oracle


def walked(messages):
    """Every alert, found record by record in exact arithmetic."""
    by_hotel = defaultdict(list)
    for r in alerts.scored_records(messages).collect():
        by_hotel[r.Hotel_Name].append((r.timestamp, r.partition, r.offset, Fraction(r.score)))
    found = []
    for hotel, records in by_hotel.items():
        records.sort()
        scores, run, number = [r[3] for r in records], None, 0
        for i, r in enumerate(records, 1):
            drop = sum(scores[: i - 10]) / (i - 10) - sum(scores[i - 10 : i]) / 10 if i >= 20 else 0
            if drop >= 1:
                if run is None:
                    number += 1
                    run = [hotel, number, r[0], None, drop]
                    found.append(run)
                run[4] = max(run[4], drop)
            elif run is not None:
                run[3], run = r[0], None
    return [(*r[:4], float(r[4])) for r in found]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alerts_of_the_topic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    oracle.assert_same(oracle.rows(alerts.live_satisfaction_alerts_job(spark, data_dir)), walked(tables.messages(spark, data_dir)))


def made_up_messages(spark, n: int = 900):
    """Made-up records of three hotels, whose scores sink and recover, some at the same time."""
    draw, start, rows = random.Random(5), datetime.datetime(2024, 1, 1), []
    for i in range(n):
        hotel = draw.choice(["busy"] * 6 + ["calm", "rare"])
        score = draw.choice(["9", "9.5", "8"]) if (i // 90) % 3 != 2 else draw.choice(["4", "7.5", " 6 ", "none"])
        value = json.dumps({"Hotel_Name": hotel, "Reviewer_Score": score}).encode()
        rows.append(("t", i % 3, i // 3, start + datetime.timedelta(minutes=draw.choice([4, 5]) * i), 0, None, value))
    return spark.createDataFrame(rows, tables.MESSAGE_SCHEMA)


def test_late_records_batches_and_a_restart_change_nothing(spark):
    base = tempfile.mkdtemp(prefix="alerts-")
    folder, out, cp = (os.path.join(base, p) for p in ("topic", "out", "cp"))
    messages = made_up_messages(spark).cache()
    read = None
    for part in ("offset < 100 and partition != 1", "offset >= 200", "offset between 100 and 199 or (offset < 100 and partition = 1)"):
        messages.where(part).coalesce(1).write.mode("append").parquet(folder)
        read = part if read is None else f"{read} or {part}"
        jobs.drain([alerts.start_satisfaction_alerts(topic.read_topic_files(spark, folder), out, cp)])
        expected = walked(messages.where(read))
        assert expected
        oracle.assert_same(oracle.rows(alerts.read_alerts(spark, out)), expected)
