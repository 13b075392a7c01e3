"""Stream jobs: after the topic is drained, each output equals its batch report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import scores, trends, words
from hotelpulse.streaming import jobs
from tests import oracle


def decoded(spark, data_dir):
    return jobs.decode(tables.messages(spark, data_dir))


def same(a, b, ordered=False):
    oracle.assert_same(oracle.rows(a), oracle.rows(b), ordered)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_dashboard_equals_batch(spark, data_dir):
    got = jobs.review_dashboard_stream_job(spark, data_dir)
    same(got, scores.hotel_scores(decoded(spark, data_dir)), ordered=True)


def test_keyed_reports_equal_batch(spark, data_dir):
    d = decoded(spark, data_dir)
    stop = StopWords(tables.stop_words(spark, data_dir))
    same(jobs.stream_nationality_scores_job(spark, data_dir), scores.nationality_scores(d))
    same(jobs.stream_review_volume_job(spark, data_dir), trends.review_volume(d))
    same(jobs.stream_geo_distribution_job(spark, data_dir), scores.geo_distribution(d))
    same(jobs.stream_word_count_upsert_job(spark, data_dir), words.word_count_table(d, stop, words.POSITIVE))
    same(jobs.stream_hourly_hotel_activity_job(spark, data_dir), jobs.hourly_hotel_activity(d))
    same(jobs.stream_message_rate_job(spark, data_dir), jobs.message_rate(tables.messages(spark, data_dir)))


def test_views_equal_batch(spark, data_dir):
    d = decoded(spark, data_dir)
    stop = StopWords(tables.stop_words(spark, data_dir))
    same(jobs.stream_kpi_overview_job(spark, data_dir), scores.kpi_overview(d))
    same(jobs.stream_rating_trend_job(spark, data_dir), trends.rating_trend(d))
    same(jobs.stream_trending_keywords_job(spark, data_dir), words.trending_keywords(d, stop))
    same(jobs.stream_top_words_per_hotel_job(spark, data_dir), words.top_words_per_hotel(d, stop))


def test_leaderboard_equals_batch(spark, data_dir):
    d = decoded(spark, data_dir)
    stop = StopWords(tables.stop_words(spark, data_dir))
    counts = words.word_count_table(d, stop, words.POSITIVE)
    from hotelpulse.operators import ranking

    expected = ranking.top_n(
        counts, [F.col("count").desc(), F.col("Hotel_Name").asc_nulls_first(), F.col("word")], 50
    ).select(F.col("rank").cast("int"), "Hotel_Name", "word", "count")
    same(jobs.keyword_leaderboard_stream_job(spark, data_dir), expected, ordered=True)


def test_deduplicated_scores(spark, data_dir):
    m = tables.messages(spark, data_dir).where(F.col("value").isNotNull()).dropDuplicates(["value"])
    same(jobs.stream_deduplicated_hotel_scores_job(spark, data_dir), scores.hotel_score_table(jobs.decode(m)))


def test_landing_jobs(spark, data_dir):
    n = tables.messages(spark, data_dir).count()
    landed = jobs.message_decode_job(spark, data_dir)
    assert landed.count() == n
    same(landed, decoded(spark, data_dir))
    quarantined = jobs.invalid_message_quarantine_job(spark, data_dir)
    keys = quarantined.select("partition", "offset").distinct().count()
    assert keys == quarantined.count()
    docs = jobs.review_document_stream_job(spark, data_dir)
    assert docs.count() == n
    inspect = jobs.review_topic_inspect_job(spark, data_dir)
    assert inspect.select("partition", "offset", "field").distinct().count() == inspect.count()


def test_late_records_match_sequential_scan(spark, data_dir):
    got = {r.partition: tuple(r)[1:] for r in jobs.stream_late_records_job(spark, data_dir).collect()}
    rows = tables.messages(spark, data_dir).select("partition", "offset", "timestamp").orderBy("partition", "offset").collect()
    expected = {}
    state = {}
    for r in rows:
        n, late, worst, top = state.get(r.partition, (0, 0, None, None))
        if top is not None and (top - r.timestamp).total_seconds() > 600:
            late += 1
            behind = int((top - r.timestamp).total_seconds() // 1)
            worst = behind if worst is None else max(worst, behind)
        top = r.timestamp if top is None else max(top, r.timestamp)
        state[r.partition] = (n + 1, late, worst, top)
    expected = {p: (v[0], v[1], v[2]) for p, v in state.items()}
    assert got == expected


def test_approx_leaderboard_bounds(spark, data_dir):
    d = decoded(spark, data_dir)
    stop = StopWords(tables.stop_words(spark, data_dir))
    exact = {(r.Hotel_Name, r.word): r["count"] for r in words.word_count_table(d, stop, words.POSITIVE).collect()}
    total = sum(exact.values())
    est = {(r.Hotel_Name, r.word): r["count"] for r in jobs.approx_stream_keyword_leaderboard_job(spark, data_dir).collect()}
    assert len(est) == min(50, len(exact))
    for k, c in est.items():
        assert abs(c - exact.get(k, 0)) <= 0.001 * total
    cut = sorted(exact.values(), reverse=True)[min(50, len(exact)) - 1]
    for k, c in exact.items():
        if c > cut + 0.002 * total:
            assert k in est


def _python_reason(value):
    import json

    if value is None:
        return "not_json"
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    hotel = obj.get("Hotel_Name")
    if hotel is None:
        return "no_hotel"
    if isinstance(hotel, str) and hotel.strip(" ") == "":
        return "no_hotel"
    return None


def test_quarantine_matches_brute_force(spark, data_dir, tmp_path):
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    source = jobs.topic.read_topic_files(spark, tables.messages_path(data_dir))
    jobs.drain([jobs.start_invalid_message_quarantine(source, out, cp)])
    bad = {(r.partition, r.offset): r.reason for r in jobs.read_quarantine(spark, out).collect()}
    good = {(r.partition, r.offset) for r in jobs.read_quarantine(spark, out, "valid").collect()}
    records = tables.messages(spark, data_dir).select("partition", "offset", "value").collect()
    assert not (good & set(bad)) and len(good) + len(bad) == len(records)
    expected = {(r.partition, r.offset): _python_reason(r.value) for r in records}
    assert {k: v for k, v in expected.items() if v} == bad


def test_watermark_options_keep_results_when_nothing_is_late(spark, sf0001, tmp_path):
    from hotelpulse.sources import topic
    from hotelpulse.streaming.sinks import ChangelogTable

    source = topic.read_topic_files(spark, tables.messages_path(sf0001))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    query = jobs.start_changelog(jobs.message_rate(source, watermark="1000 days"), ChangelogTable(out, ["window_start"]), cp, jobs.DRAIN, "rate")
    jobs.drain([query])
    same(ChangelogTable(out, ["window_start"]).read(spark).select("window_start", "num_records", "num_undecodable", "num_bytes"),
         jobs.message_rate(tables.messages(spark, sf0001)))
    deduped = jobs.distinct_payloads(topic.read_topic_files(spark, tables.messages_path(sf0001)), watermark="1000 days")
    q = deduped.writeStream.format("memory").queryName("dedup_check").trigger(availableNow=True).start()
    jobs.drain([q])
    expected = tables.messages(spark, sf0001).where(F.col("value").isNotNull()).select("value").distinct().count()
    assert spark.table("dedup_check").count() == expected


def test_hours_are_utc_in_any_session_zone(spark):
    import datetime

    # made-up records stamped at 10:45 UTC; in a +05:30 zone the local hour starts at 10:30 UTC
    df = spark.createDataFrame(
        [(datetime.datetime(2024, 1, 15, 10, 45, tzinfo=datetime.timezone.utc), "H", "8.0")],
        "timestamp timestamp, Hotel_Name string, Reviewer_Score string",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        start = jobs.hourly_hotel_activity(df).select(F.unix_seconds("hour_start")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert start == int(datetime.datetime(2024, 1, 15, 10, 0, tzinfo=datetime.timezone.utc).timestamp())
