"""Types found from dirty cells."""

from __future__ import annotations

import datetime

from hotelpulse import tables
from hotelpulse.sources import typed


def test_types_tolerate_dirty_cells(spark):
    n = 100
    columns = {
        "whole": ["7"] * 95 + ["x"] * 5,
        "few": ["7"] * 94 + ["x"] * 6,
        "mixed": ["7"] * 99 + [" 7.5 "],
        "large": ["7"] * 99 + ["9223372036854775808"],
        "day": ["1/31/2020"] * 97 + ["2/30/2020"] + ["", None],
        "none": [None, " NA ", ""] * 33 + [None],
        "a.b": [" +5 "] * n,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    types = typed.column_types(df.repartition(7))
    assert [(t.column_name, t.type, t.num_filled, t.num_misfits) for t in types] == [
        ("whole", "bigint", 100, 5), ("few", "string", 100, 0), ("mixed", "double", 100, 0), ("large", "double", 100, 0),
        ("day", "date", 98, 1), ("none", "string", 0, 0), ("a.b", "bigint", 100, 0),
    ]
    table = typed.typed(df, types)
    assert [f.dataType.simpleString() for f in table.schema] == [t.type for t in types]
    assert table.where("whole = 7").count() == 95 and table.first()["day"] == datetime.date(2020, 1, 31) and table.first()["a.b"] == 5
    assert sorted(map(tuple, typed.misfits(df, types).collect())) == [("day", "2/30/2020")] + [("whole", "x")] * 5
    assert typed.misfits(df.select("few"), typed.column_types(df.select("few"))).count() == 0


def test_review_csv(spark, sf001):
    got = {r.column_name: r for r in typed.review_csv_typing_job(spark, sf001).collect()}
    assert len(got) == 17 and sum(r.num_misfits for r in got.values()) > 0
    assert got["Reviewer_Score"].type == "double" and got["Review_Date"].type == "date" and got["Hotel_Name"].type == "string"
    assert typed.column_types(tables.reviews(spark, sf001).limit(0))[0].num_filled == 0
