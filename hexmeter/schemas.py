"""Column names and declared types of the source tables."""

from __future__ import annotations

from collections.abc import Mapping

CELL_KEY = ("hex_id",)
LABEL = "cost_of_living"

# Device hours in the 0-5, 6-11, 12-17 and 18-23 hour-of-day buckets, for weekdays and weekends.
WEEKDAY_HOURS = ("work_h1", "work_h2", "work_h3", "work_h4")
WEEKEND_HOURS = ("wn_h1", "wn_h2", "wn_h3", "wn_h4")

ACTIVITY_TYPES = {
    "total_hours": "double",
    "unique_devices": "bigint",
    "unique_days": "bigint",
    **dict.fromkeys(WEEKDAY_HOURS + WEEKEND_HOURS, "double"),
}
ACTIVITY_COLUMNS = tuple(ACTIVITY_TYPES)

# Point of interest (POI) categories for which the data provider supplies per-cell counts.
COUNT_COLUMNS = (
    "bank",
    "atm",
    "cafe",
    "restaurant",
    "post_office",
    "fuel",
    "education",
    "fire_station",
    "negative",
    "cinema",
    "internet_cafe",
    "doctors",
    "car_wash",
    "police",
    "supermaxi",
    "bco_pichincha",
)
COUNT_TYPES = dict.fromkeys(COUNT_COLUMNS, "bigint")

MEASURE_COLUMNS = ACTIVITY_COLUMNS + COUNT_COLUMNS

# Default POI categories for the distance columns.
STANDARD_CATEGORIES = (
    "supermarket",
    "hospital",
    "school",
    "park",
    "restaurant",
    "bank",
    "cafe",
    "fuel",
)

LABELLED_CELL_TYPES = {"hex_id": "string", LABEL: "double"}

# Expected schema of each stage folder that contains CSV files.
CSV_FOLDER_TYPES = {
    "summary_hours": {"hex_id": "string", **ACTIVITY_TYPES},
    "poi_counts": {"hex_id": "string", **COUNT_TYPES},
    "train": LABELLED_CELL_TYPES,
    "test": LABELLED_CELL_TYPES,
}
POI_FOLDER = "poi_coordinates"
MAP_FOLDER = "map_points"

SOURCE_TYPES = {
    "hex_cells": {
        "hex_id": "string",
        "lat": "double",
        "lon": "double",
        "grid_i": "int",
        "grid_j": "int",
    },
    "train_cells": LABELLED_CELL_TYPES,
    "test_cells": LABELLED_CELL_TYPES,
    "summary_hours": {
        "row_index": "bigint",
        "hex_id": "string",
        **ACTIVITY_TYPES,
        "observed_at": "timestamp",
        "loaded_at": "timestamp",
    },
    "poi_counts": {"hex_id": "string", **COUNT_TYPES},
    "poi_coordinates": {"category": "string", "poi_lat": "double", "poi_lon": "double"},
    "map_points": {
        "point_id": "bigint",
        "amenity": "string",
        "shop": "string",
        "name": "string",
        "geometry": "struct<type: string, coordinates: array<double>>",
        "edited": "string",
    },
    "staged_files": {
        "file_path": "string",
        "folder": "string",
        "modified_at": "timestamp",
        "content": "string",
    },
    "feature_history": {
        "row_id": "bigint",
        "hex_id": "string",
        "refreshed_at": "timestamp",
        LABEL: "double",
        "lat": "double",
        "lon": "double",
        **ACTIVITY_TYPES,
        **COUNT_TYPES,
    },
    "run_predictions": {
        "run_name": "string",
        "hex_id": "string",
        "fold": "int",
        "prediction": "double",
    },
    "model_training_log": {
        "uuid": "string",
        "created_at": "timestamp",
        "model_name": "string",
        "version_name": "string",
        "metrics": "string",
        "training_parameters": "string",
        "champion_version_name": "string",
        "champion_metrics": "string",
        "comment": "string",
    },
    "registry_events": {
        "event_id": "bigint",
        "created_at": "timestamp",
        "model_name": "string",
        "version_name": "string",
        "kind": "string",
        "attr_name": "string",
        "attr_value": "string",
        "params": "struct<n_estimators: int, max_depth: int, min_samples_split: int, min_samples_leaf: int>",
        "metrics": "struct<rmse: double, mae: double, r2_score: double>",
    },
}


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def text_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def number_literal(number: float | None) -> str:
    """Format a number as a full-precision Spark SQL double."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"
