"""The command line runs reports, the batch job and stream jobs."""

from __future__ import annotations

import os
import tempfile

from hotelpulse import cli, tables
from hotelpulse.plans import scores
from hotelpulse.streaming import jobs
from tests import oracle


def test_report_command(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "hotel_scores")
    cli.main(["report", "hotel_scores", "--data", sf0001, "--out", out], spark)
    oracle.assert_same(oracle.rows(spark.read.parquet(out)), oracle.rows(scores.hotel_scores_job(spark, sf0001)))


def test_batch_report_command(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-batch-")
    cli.main(["batch-report", "--data", sf0001, "--out", out], spark)
    assert sorted(os.listdir(out)) == sorted(["hotel_scores", "negative_words", "positive_words", "seasonal_scores"])


def test_stream_command_once(spark, sf0001):
    base = tempfile.mkdtemp(prefix="cli-stream-")
    out, cp = os.path.join(base, "out"), os.path.join(base, "cp")
    cli.main(
        [
            "stream", "dashboard", "--topic-files", tables.messages_path(sf0001),
            "--stop-words", os.path.join(sf0001, "stop_words.parquet"),
            "--out", out, "--checkpoint", cp, "--once",
        ],
        spark,
    )
    expected = scores.hotel_scores(jobs.decode(tables.messages(spark, sf0001)))
    oracle.assert_same(oracle.rows(jobs.read_dashboard(spark, out, "hotel_scores")), oracle.rows(expected), ordered=True)
