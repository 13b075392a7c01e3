"""Sources and sinks: inferred CSV, streaming CSV, console, decoding rules."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions import messages as msg
from hotelpulse.sources import files, topic
from hotelpulse.streaming import jobs, sinks


def test_inferred_csv_types(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="infer-"), "t")
    df = spark.createDataFrame([("A", 7.5, 3), ("B", 8.0, 4)], "Hotel_Name string, Reviewer_Score double, n int")
    files.write_csv(df, path)
    back = files.read_csv_inferred(spark, path)
    assert dict(back.dtypes) == {"Hotel_Name": "string", "Reviewer_Score": "double", "n": "int"}


def test_stream_csv_and_console_sinks(spark, sf0001):
    base = tempfile.mkdtemp(prefix="sinks-")
    source = topic.read_topic_files(spark, tables.messages_path(sf0001))
    rows = jobs.decode(source).select("partition", "offset", "Hotel_Name")
    q = sinks.start_csv_sink(rows, os.path.join(base, "csv"), os.path.join(base, "cp"))
    jobs.drain([q])
    assert spark.read.option("header", "true").csv(os.path.join(base, "csv")).count() == tables.messages(spark, sf0001).count()
    board = jobs.decode(topic.read_topic_files(spark, tables.messages_path(sf0001))).groupBy("Hotel_Name").count()
    jobs.drain([sinks.start_console(board.orderBy(F.desc("count")), rows=5)])


def test_decoding_rules(spark):
    # made-up message payloads covering the decoding rules
    values = [
        '{"Hotel_Name":"Alpha","Reviewer_Score":7.5}',
        '{"Hotel_Name":"Alpha","extra":1}',
        '{"hotel_name":"Alpha"}',
        '{"Positive_Review":NaN}',
        '{bad',
        '{"Hotel_Name":"B"} trailing',
        None,
    ]
    df = spark.createDataFrame([(v.encode() if v else None,) for v in values], "value binary")
    text = msg.value_text("value")
    got = df.select(msg.review_struct(text).alias("r"), msg.is_json_object(text).alias("ok")).select(
        "r.Hotel_Name", "r.Reviewer_Score", "r.Positive_Review", "ok"
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Alpha", "7.5", None, True),
        ("Alpha", None, None, True),
        (None, None, None, True),
        (None, None, '"NaN"', True),
        (None, None, None, False),
        ("B", None, None, True),
        (None, None, None, False),
    ]


def test_feed_escapes_control_characters_as_codes(spark):
    import json

    from hotelpulse.tables import REVIEW_SCHEMA

    # made-up cells with control characters and a literal backslash before 'r'
    cells = ["a\rb", "c\bd", "e\ff", "g\x01h", "line\nbreak\ttab", "back\\rslash", "café 很好", None]
    row = tuple(cells[i % len(cells)] for i in range(17))
    df = spark.createDataFrame([row], REVIEW_SCHEMA)
    value = df.select(msg.encode_review().alias("v")).first().v
    assert "\\r" not in value.replace("\\\\", "") and "\\u000D" in value and "\\u0008" in value and "\\u000C" in value
    assert "\\n" in value and "\\t" in value and "café 很好" in value
    assert ", " not in value.split('"Hotel_Address"')[0]
    assert tuple(json.loads(value).values()) == row
