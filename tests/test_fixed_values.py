"""Tests for fixed values and query reports. Expected values are hard-coded to catch incorrect library constants."""

from __future__ import annotations

import json
import math

import pytest
from hexmeter.queries import geography, history, loading, places, predictions
from hexmeter.schemas import MEASURE_COLUMNS
from tests.compare import run_sql, to_tuples

# Shop and amenity tags counted in each POI category.
SHOPS = {
    "groceries_shop": "bakery greengrocer butcher alcohol beverages convenience hardware department_store laundry",
    "lux_shop": "florist gift confectionery",
    "tech_shop": "electronics mobile_phone beauty optician shoes",
    "car_shop": "car_parts tyres",
    "other_shop": "yes",
}
AMENITIES = {
    "health": "doctors veterinary",
    "security": "police fire",
    "financial": "bank atm",
    "leisure": "restaurant internet_cafe",
    "education": "school college",
    "cars": "parking_entrance parking bus_station",
    "negative": "waste_disposal love_hotel prison gambling stripclub sanitary_dump_station casino grave_yard",
    "sea": "boat_rental scuba_diving ferry_terminal boat_storage dive_centre",
}


def test_normal_quantiles_match_published_values(spark, small_source):
    actual = dict(
        to_tuples(
            predictions.residual_normal_quantiles(spark, small_source).select(
                "pct", "normal_quantile"
            )
        )
    )
    expected = {
        1: -2.326348,
        5: -1.644854,
        25: -0.674490,
        50: 0,
        90: 1.281552,
        99: 2.326348,
    }
    assert {pct: actual[pct] for pct in expected} == pytest.approx(expected, abs=1e-6)


def test_approximate_medians_are_within_rank_error_bounds(spark, source):
    history_pdf = run_sql("FROM feature_history", source).to_pandas()
    actual = to_tuples(history.approx_feature_medians(spark, source))
    assert sorted(feature for feature, _, _ in actual) == sorted(MEASURE_COLUMNS)
    for feature, count, median in actual:
        values = sorted(history_pdf[feature].dropna())
        assert count == len(values) and (median is None) == (not values)
        if values:
            low = max(math.floor(0.499 * count) - 1, 0)
            high = min(math.ceil(0.501 * count), count - 1)
            assert values[low] <= median <= values[high]


def test_imputation_writes_medians_to_output_directory(spark, small_source, tmp_path):
    history.median_imputation(spark, small_source, str(tmp_path))
    labelled_pdf = (
        run_sql(history.SNAPSHOT_READ_SQL, small_source)
        .to_pandas()
        .dropna(subset="cost_of_living")
    )
    assert json.loads((tmp_path / "medians.json").read_text())[
        "work_h3"
    ] == pytest.approx(labelled_pdf.work_h3.median())


def test_queries_report_missing_centres_group_sizes_and_skipped_files(
    spark, source, reports
):
    missing_centre_count = (
        geography.distance_feature_view(spark, source).where("lat IS NULL").count()
    )
    assert reports("have no centre") == (missing_centre_count,)

    group_sizes = dict(
        places.point_group_coordinates(spark, source)
        .groupBy("poi_group")
        .count()
        .collect()
    )
    assert reports("per group") == group_sizes

    loading.poi_json_flatten(spark, source)
    skipped_df = loading.json_document_scan(spark, source).where(
        "status <> 'ok' AND file_path LIKE 'poi_coordinates/%'"
    )
    assert reports("skipped POI files") == dict(
        skipped_df.groupBy("status").count().collect()
    )
