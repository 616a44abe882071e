"""Tests for physical plan properties that affect query scalability."""

from __future__ import annotations

import re

import pytest

from hexmeter.limits import SMALL_INPUT_BYTES
from hexmeter.queries.catalog import get_builtin_queries


@pytest.fixture
def plan(spark, small_source, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            SMALL_INPUT_BYTES.setting: 0,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )

    def explain(name):
        get_builtin_queries()[name](spark, small_source).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("point_to_hex_index", 0),
        ("parent_centre_distance", 0),
        ("promotion_decision", 0),
        ("holdout_split", 0),
        ("point_cell_assignment", 0),
        ("hex_index_to_centre", 1),
        ("hourly_activity_view", 1),
        ("snapshot_read", 1),
        ("best_run_per_model", 1),
        ("null_profile", 1),
        ("activity_profile", 2),
        ("cell_source_coverage", 2),
        ("poi_density_features", 3),
    ],
)
def test_plan_has_expected_shuffles_and_no_expensive_operators(plan, name, shuffles):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Window", plan_text)


def test_predicate_pushdown_and_column_pruning(plan):
    assert re.search(
        r"PushedFilters: .*EqualTo\(refreshed_at.*EqualTo\(bank,0\)",
        plan("filtered_table_load"),
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(refreshed_at", plan("snapshot_read")
    )
    assert "ReadSchema: struct<hex_id:string,total_hours:double>" in plan(
        "poi_density_features"
    )


def test_top_and_bottom_cells_applies_group_limit_before_shuffle(plan):
    assert (
        len(re.findall("WindowGroupLimit .* Partial", plan("top_and_bottom_cells")))
        == 2
    )


def test_neighbour_search_runs_in_jvm_for_small_parent_groups(plan):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow", plan("nearest_cell_in_parent")
    )
