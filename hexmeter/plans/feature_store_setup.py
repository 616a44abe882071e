"""Publish the standard feature views and the training dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.features.activity import aggregate_activity_by_cell
from hexmeter.features.cells import CellSources, filter_labelled, with_centres
from hexmeter.features.distances import with_poi_distances
from hexmeter.features.store import FeatureStore
from hexmeter.operators.columns import replace_nan_with_null
from hexmeter.schemas import COUNT_COLUMNS, LABEL, quoted
from hexmeter.session import map_concurrently

CELL_ENTITY = "hex_entity"
DISTANCE_VIEW = "hex_distance_features"
HOURLY_VIEW = "hex_hourly_features"
COUNT_VIEW = "hex_poi_count_features"
TRAINING_DATASET = "train_ds"
TRAINING_VIEW = "training_features"

VIEW_DESCRIPTIONS = {
    DISTANCE_VIEW: "The cell's centre and its kilometres to the nearest POI of each standard category",
    HOURLY_VIEW: "The cell's device hours, devices and days, summed over its activity reports",
    COUNT_VIEW: "The supplier's numbers of POIs of sixteen kinds in the cell",
}


def set_up_feature_store(
    store: FeatureStore, sources: CellSources, pois_df: DataFrame, version: str = "v1"
) -> DataFrame:
    """Register the cell entity and the three feature views, then save and return the labelled dataset.

    Anything already stored under ``version`` is kept, so an interrupted run resumes where it left off.
    """
    view_builders = {
        DISTANCE_VIEW: lambda: with_poi_distances(
            with_centres(sources.cells(), sources.centres), pois_df
        ),
        HOURLY_VIEW: lambda: aggregate_activity_by_cell(sources.activity),
        COUNT_VIEW: lambda: sources.counts.selectExpr("hex_id", *COUNT_COLUMNS),
    }

    def register_view(name: str) -> None:
        store.register_view(
            name, version, CELL_ENTITY, view_builders[name](), VIEW_DESCRIPTIONS[name]
        )

    store.register_entity(CELL_ENTITY, ["hex_id"])
    map_concurrently(store.spark, register_view, view_builders)
    spine_df = replace_nan_with_null(sources.train.select("hex_id", LABEL))
    return store.generate_dataset(
        TRAINING_DATASET,
        version,
        spine_df,
        [(name, version) for name in view_builders],
        [LABEL],
    )


def register_training_view(store: FeatureStore, version: str = "v1") -> DataFrame:
    """Register a version of the training dataset as a view: one row per labelled cell, with its mean label."""
    labelled_df = filter_labelled(store.read_dataset(TRAINING_DATASET, version))
    aggregates = [
        (F.avg if name == LABEL else F.max)(quoted(name)).alias(name)
        for name in labelled_df.drop("hex_id").columns
    ]
    description = "The cell's mean label with the features of the three standard views"
    cells_df = labelled_df.groupBy("hex_id").agg(*aggregates)
    return store.register_view(
        TRAINING_VIEW, version, CELL_ENTITY, cells_df, description
    )
