"""Rebuild the published train and test feature tables from raw tables or directly from the stage."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.features.cells import DATASETS, CellSources
from hexmeter.features.tables import feature_table
from hexmeter.operators.statistics import sum_per_key
from hexmeter.plans.ingestion import conform_to_schema, ingest_raw_tables
from hexmeter.schemas import COUNT_COLUMNS, CSV_FOLDER_TYPES, POI_FOLDER
from hexmeter.session import checkpoint, checkpoint_and_measure, run_concurrently
from hexmeter.sources.json_files import (
    flatten_pois,
    read_json_files,
    skipped_by_reason,
    skipped_files,
)
from hexmeter.sources.stage import Stage
from hexmeter.sources.stored import Namespace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The tables written by a refresh, and the ``row_counts`` of the two feature tables."""

    train_features: DataFrame
    test_features: DataFrame
    skipped_poi_files: DataFrame
    poi_categories: DataFrame
    row_counts: dict[str, int]

    def stacked(self) -> DataFrame:
        """Union the train and test feature tables, with a ``dataset`` column identifying the source."""
        train_df = self.train_features.selectExpr("'train' AS dataset", "*")
        return train_df.union(self.test_features.selectExpr("'test' AS dataset", "*"))


def refresh_feature_tables(
    sources: CellSources, stage: Stage, feature_namespace: Namespace
) -> RefreshResult:
    """Overwrite ``train_features`` and ``test_features``, using POIs from the stage's JSON files.

    Also writes two reports: the skipped POI files and the POI count per category.
    """
    files_df = read_json_files(stage, [POI_FOLDER])
    pois_df = checkpoint(flatten_pois(files_df).drop("file_path"))
    skipped_counts = skipped_by_reason(files_df)
    count_exprs = {
        f"{dataset}_features": F.count_if(F.col("dataset") == dataset)
        for dataset in DATASETS
    }
    features_df, row_counts = checkpoint_and_measure(
        feature_table(sources, pois_df).withColumn("refreshed_at", F.now()),
        **count_exprs,
    )
    tables = {
        f"{dataset}_features": features_df.filter(F.col("dataset") == dataset).drop(
            "dataset"
        )
        for dataset in DATASETS
    }
    tables |= {
        "skipped_poi_files": skipped_files(files_df).hint("rebalance"),
        "poi_categories": pois_df.groupBy("category").count(),
    }
    written_tables = run_concurrently(
        stage.spark,
        *[partial(feature_namespace.replace, name, df) for name, df in tables.items()],
    )
    log.info(
        "wrote %s to %s; skipped POI files: %s",
        row_counts,
        feature_namespace.name,
        skipped_counts,
    )
    return RefreshResult(*written_tables, row_counts)


def load_and_refresh(
    stage: Stage,
    centres_df: DataFrame,
    raw_namespace: Namespace,
    feature_namespace: Namespace,
) -> RefreshResult:
    """Run a full refresh: reload the raw tables from the stage, then rebuild the feature tables from them.

    Every table is fully overwritten, so an interrupted job can simply be rerun.
    """
    raw_tables = ingest_raw_tables(stage, raw_namespace)
    typed_tables = {
        name: conform_to_schema(stage, name, raw_tables[name], types)
        for name, types in CSV_FOLDER_TYPES.items()
    }
    poi_counts_df = sum_per_key(typed_tables["poi_counts"], ["hex_id"], COUNT_COLUMNS)
    sources = CellSources(
        typed_tables["train"],
        typed_tables["test"],
        centres_df,
        typed_tables["summary_hours"],
        poi_counts_df,
    )
    return refresh_feature_tables(sources, stage, feature_namespace)
