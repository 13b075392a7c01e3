"""The dashboard's cube, guest destinations and incidents against their SQL statements and small made-up rows."""

from __future__ import annotations

import datetime

import pytest

from hotelpulse import tables
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import cube, destinations, incidents, scores
from tests import oracle

CASES = [
    (cube.dashboard_cube_job, cube.DASHBOARD_CUBE_SQL),
    (destinations.guest_destinations_job, destinations.GUEST_DESTINATIONS_SQL),
    (incidents.hotel_incident_bursts_job, incidents.HOTEL_INCIDENT_BURSTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, query):
    data_dir = request.getfixturevalue(folder)
    oracle.check(job(spark, data_dir), data_dir, query)


def reviews(spark, *rows: dict):
    """Made-up reviews; columns that a row doesn't name are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in tables.REVIEW_COLUMNS) for r in rows], tables.REVIEW_SCHEMA)


def test_cube_without_filters_is_the_overview_even_without_reviews(spark, odd):
    for source in (tables.reviews(spark, odd), reviews(spark)):
        total = cube.dashboard_cube(source).where("filtered_by = ''").drop("filtered_by", "Hotel_Name", "period", "nationality")
        oracle.assert_same(oracle.rows(total), oracle.rows(scores.kpi_overview(source)))


def test_a_hotel_lies_in_the_longest_country_that_ends_its_address(spark):
    rows = [
        dict(Hotel_Address=" 1 High St London UNITED Kingdom ", Reviewer_Nationality=" Kingdom ", Reviewer_Score="8"),
        dict(Hotel_Address="Malahide Northireland", Reviewer_Nationality="Ireland"),
        dict(Hotel_Address="ireland", Reviewer_Nationality="United Kingdom", Reviewer_Score="bad"),
        dict(Reviewer_Nationality="  "),
    ]
    got = {(r.hotel_country, r.nationality): (r.num_reviews, r.avg_score, r.lift) for r in destinations.guest_destinations(reviews(spark, *rows)).collect()}
    assert got == {
        ("united kingdom", "kingdom"): (1, 8.0, 4.0),
        (None, "ireland"): (1, None, 2.0),
        ("ireland", "united kingdom"): (1, None, 4.0),
        (None, None): (1, None, 2.0),
    }
    assert destinations.guest_destinations(reviews(spark)).count() == 0


def test_a_burst_ends_after_two_quiet_weeks(spark):
    def said(day: int, text: str) -> dict:
        date = datetime.date(2021, 1, 1) + datetime.timedelta(day)
        return dict(Hotel_Name="H", Review_Date=f"{date.month}/{date.day}/{date.year}", Negative_Review=text)

    noise = [said(d, "Drilling, drilling!") for d in (0, 14, 14, 28, 42)] + [said(57, "drilling")]
    quiet = [said(100 + i, "the bed") for i in range(54)]
    stop = StopWords(spark.createDataFrame([("the",)], "word string"))
    got = incidents.incident_bursts(reviews(spark, *noise, *quiet), stop).collect()
    assert [(r.word, r.first_day.isoformat(), r.last_day.isoformat(), r.num_reviews, r.all_reviews, r.lift) for r in got] == [
        ("drilling", "2021-01-01", "2021-02-12", 5, 5, 10.0)
    ]
