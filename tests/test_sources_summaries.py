"""Certificate, incident, school, amenity, transport, noise and price index queries
compared with DuckDB statements of the same results, on regular and odd tables."""

from __future__ import annotations

import pytest
from compare import assert_same

from arealens.operators import amenities as amen_ops
from arealens.operators import certificates as cert_ops
from arealens.operators import incidents as inc_ops
from arealens.operators import noise as noise_ops
from arealens.operators import price_index as hpi_ops
from arealens.operators import schools as school_ops
from arealens.operators import transport as tr_ops
from arealens.plans import amenities, certificates, incidents, noise, price_index, schools, transport

CASES = [
    (certificates.refresh_certificates, cert_ops.REFRESH_CERTIFICATES_SQL),
    (certificates.floor_area_stats, cert_ops.FLOOR_AREA_STATS_SQL),
    (certificates.energy_rating_counts, cert_ops.ENERGY_RATING_COUNTS_SQL),
    (certificates.price_per_square_metre, cert_ops.PRICE_PER_SQUARE_METRE_SQL),
    (incidents.refresh_incidents, inc_ops.REFRESH_INCIDENTS_SQL),
    (incidents.incidents_by_category, inc_ops.INCIDENTS_BY_CATEGORY_SQL),
    (incidents.incidents_by_month, inc_ops.INCIDENTS_BY_MONTH_SQL),
    (incidents.incident_totals, inc_ops.INCIDENT_TOTALS_SQL),
    (incidents.ordered_summaries, inc_ops.ORDERED_SUMMARIES_SQL),
    (schools.latest_inspection_ratings, school_ops.LATEST_INSPECTION_RATINGS_SQL),
    (schools.refresh_schools, school_ops.REFRESH_SCHOOLS_SQL),
    (schools.school_rating_counts, school_ops.SCHOOL_RATING_COUNTS_SQL),
    (schools.school_phase_counts, school_ops.SCHOOL_PHASE_COUNTS_SQL),
    (schools.school_area_stats, school_ops.SCHOOL_AREA_STATS_SQL),
    (amenities.classify_pois, amen_ops.CLASSIFY_POIS_SQL),
    (amenities.pois_in_area_boxes, amen_ops.POIS_IN_AREA_BOXES_SQL),
    (amenities.refresh_amenities, amen_ops.REFRESH_AMENITIES_SQL),
    (amenities.amenity_counts, amen_ops.AMENITY_COUNTS_SQL),
    (amenities.amenity_pivot, amen_ops.AMENITY_PIVOT_SQL),
    (amenities.total_amenities, amen_ops.TOTAL_AMENITIES_SQL),
    (amenities.amenity_digest, amen_ops.AMENITY_DIGEST_SQL),
    (transport.rail_stations, tr_ops.RAIL_STATIONS_SQL),
    (transport.refresh_transport, tr_ops.REFRESH_TRANSPORT_SQL),
    (transport.nearest_stations, tr_ops.NEAREST_STATIONS_SQL),
    (transport.station_band_counts, tr_ops.STATION_BAND_COUNTS_SQL),
    (transport.journey_stats, tr_ops.JOURNEY_STATS_SQL),
    (transport.mean_commute, tr_ops.MEAN_COMMUTE_SQL),
    (noise.refresh_noise, noise_ops.REFRESH_NOISE_SQL),
    (noise.noise_flags, noise_ops.NOISE_FLAGS_SQL),
    (price_index.refresh_price_index, hpi_ops.REFRESH_PRICE_INDEX_SQL),
]
IDS = [f.__name__ for f, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb(spark, sf001, query, sql):
    assert assert_same(query(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), sql, odd)


def test_incidents_for_areas_matches_duckdb(spark, sf001):
    assert assert_same(incidents.incidents_for_areas(spark, sf001, 1.0, "2025-01-01"), inc_ops.INCIDENTS_FOR_AREAS_SQL, sf001) > 0


def test_incidents_for_areas_thirty_day_mode_counts_repeated_months(spark, sf001):
    cal = incidents.incidents_for_areas(spark, sf001, 1.0, "2025-03-31", "calendar")
    thirty = incidents.incidents_for_areas(spark, sf001, 1.0, "2025-03-31", "thirty_day")
    dec_cal = cal.where("month = '2024-12'").count()
    assert thirty.where("month = '2024-12'").count() == 2 * dec_cal
    assert thirty.where("month = '2025-02'").count() == 0
