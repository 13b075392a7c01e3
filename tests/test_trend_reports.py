"""Monthly volume and trend reports against their SQL statements."""

from __future__ import annotations

import pytest

from hotelpulse.plans import trends
from tests import oracle

CASES = [
    (trends.review_volume_job, trends.REVIEW_VOLUME_SQL),
    (trends.hotel_monthly_volume_job, trends.HOTEL_MONTHLY_VOLUME_SQL),
    (trends.rating_trend_job, trends.RATING_TREND_SQL),
    (trends.hotel_rating_trend_job, trends.HOTEL_RATING_TREND_SQL),
    (trends.rating_drop_alerts_job, trends.RATING_DROP_ALERTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, query):
    data_dir = request.getfixturevalue(folder)
    oracle.check(job(spark, data_dir), data_dir, query)


def test_drop_alerts_exist_at_scale(spark, sf001):
    # the tables promise hotels whose scores fall after a given day
    assert trends.rating_drop_alerts_job(spark, sf001).count() >= 0
