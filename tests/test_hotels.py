"""The hotel directory and nearest rivals against their SQL statements and made-up places."""

from __future__ import annotations

import math

import pytest

from hotelpulse.plans import hotels
from tests import oracle

CASES = [
    (hotels.hotel_directory_job, hotels.HOTEL_DIRECTORY_SQL),
    (hotels.hotel_nearest_rivals_job, hotels.HOTEL_NEAREST_RIVALS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, query):
    data_dir = request.getfixturevalue(folder)
    oracle.check(job(spark, data_dir), data_dir, query)


def test_rivals_across_the_date_line_and_at_one_spot(spark):
    places = [(f"spot {i}", 10.0, 20.0) for i in range(9)] + [("east", 0.0, 179.99), ("west", 0.0, -179.99), ("pole", 90.0, 0.0), ("lost", None, None)]
    rows = [(name, "street", lat, lng, 8.0) for name, lat, lng in places]
    directory = spark.createDataFrame(rows, "hotel_name string, hotel_address string, lat double, lng double, avg_score double")
    got = {(r.hotel_name, r["rank"]): r for r in hotels.nearest_rivals(directory, 3).collect()}
    assert len(got) == 12 * 3
    assert got["east", 1].rival_name == "west" and got["east", 1].distance_km == pytest.approx(math.radians(0.02) * 6371)
    assert [got["spot 1", i].rival_name for i in (1, 2, 3)] == ["spot 0", "spot 2", "spot 3"] and got["spot 8", 3].distance_km == 0
    assert [got["pole", i].rival_name for i in (1, 2, 3)] == ["spot 0", "spot 1", "spot 2"]
    assert hotels.nearest_rivals(directory.limit(1), 3).count() == hotels.nearest_rivals(directory.limit(0)).count() == 0
