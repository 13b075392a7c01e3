"""Score reports against their SQL statements, on regular and on dirty data."""

from __future__ import annotations

import pytest

from hotelpulse.plans import scores
from tests import oracle

CASES = [
    (scores.hotel_scores_job, scores.HOTEL_SCORES_SQL, True),
    (scores.seasonal_scores_job, scores.SEASONAL_SCORES_SQL, True),
    (scores.most_reviewed_hotels_job, scores.MOST_REVIEWED_HOTELS_SQL, True),
    (scores.hotel_year_scores_job, scores.HOTEL_YEAR_SCORES_SQL, False),
    (scores.hotel_score_histogram_job, scores.HOTEL_SCORE_HISTOGRAM_SQL, False),
    (scores.hotel_stated_vs_computed_job, scores.HOTEL_STATED_VS_COMPUTED_SQL, False),
    (scores.review_count_job, scores.REVIEW_COUNT_SQL, False),
    (scores.average_rating_job, scores.AVERAGE_RATING_SQL, False),
    (scores.satisfaction_index_job, scores.SATISFACTION_INDEX_SQL, False),
    (scores.kpi_overview_job, scores.KPI_OVERVIEW_SQL, False),
    (scores.geo_distribution_job, scores.GEO_DISTRIBUTION_SQL, False),
    (scores.nationality_scores_job, scores.NATIONALITY_SCORES_SQL, False),
    (scores.nationality_hotel_mix_job, scores.NATIONALITY_HOTEL_MIX_SQL, False),
    (scores.tag_scores_job, scores.TAG_SCORES_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, query, ordered):
    data_dir = request.getfixturevalue(folder)
    oracle.check(job(spark, data_dir), data_dir, query, ordered=ordered)
