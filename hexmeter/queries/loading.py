"""Queries that ingest staged files into tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hexmeter.features.cells import CellSources
from hexmeter.plans.external_features import run_external_features
from hexmeter.plans.feature_refresh import load_and_refresh, refresh_feature_tables
from hexmeter.plans.ingestion import describe_table, ingest_raw_tables
from hexmeter.queries.workspace import create_namespace, create_stage, write_table
from hexmeter.schemas import CSV_FOLDER_TYPES, MAP_FOLDER, POI_FOLDER
from hexmeter.session import checkpoint, scratch_folder, run_concurrently
from hexmeter.sources import csv_files, json_files
from hexmeter.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def stage_file_listing(spark: SparkSession, source: str) -> DataFrame:
    """List staged files with their size, MD5 digest and modification time; equal digests indicate duplicate uploads."""
    return create_stage(spark, source).listing()


STAGE_FILE_LISTING_SQL = """
    SELECT file_path, strlen(content) AS size_bytes, md5(content) AS md5, modified_at FROM staged_files
"""


def csv_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each staged CSV file's schema, using the narrowest type that fits all values in each column."""
    stage = create_stage(spark, source, *CSV_FOLDER_TYPES)
    return csv_files.infer_file_schemas(
        csv_files.read_csv_text(stage, list(CSV_FOLDER_TYPES))
    )


def csv_file_validation(spark: SparkSession, source: str) -> DataFrame:
    """Validate each staged CSV file, reporting missing or extra columns, rejected records and parse failures."""
    return csv_files.validate_files(
        create_stage(spark, source, *CSV_FOLDER_TYPES), CSV_FOLDER_TYPES
    )


def csv_copy_by_name(spark: SparkSession, source: str) -> DataFrame:
    """Load staged activity files into one table with the declared types, matching columns by case-insensitive name."""
    raw_csv = checkpoint(
        csv_files.read_csv_text(
            create_stage(spark, source, "summary_hours"), ["summary_hours"]
        )
    )
    accepted = csv_files.copy_by_name(
        raw_csv, CSV_FOLDER_TYPES["summary_hours"], path_column="file_path"
    )
    table, _ = run_concurrently(
        spark,
        lambda: write_table(accepted, "summary_hours"),
        lambda: write_table(
            csv_files.get_rejected_records(raw_csv), "rejected_records"
        ),
    )
    return table


def raw_table_ingestion(spark: SparkSession, source: str) -> DataFrame:
    """Load the four raw tables with inferred types, and describe each column of the written tables."""
    tables = ingest_raw_tables(
        create_stage(spark, source, *CSV_FOLDER_TYPES), create_namespace(spark, "raw")
    )
    return reduce(
        DataFrame.union, (describe_table(name, table) for name, table in tables.items())
    )


def json_document_scan(spark: SparkSession, source: str) -> DataFrame:
    """Write the staged JSON documents to a table, and list their key counts along with any rejected files."""
    files = json_files.read_json_files(
        create_stage(spark, source, POI_FOLDER, MAP_FOLDER), [POI_FOLDER, MAP_FOLDER]
    )
    return json_files.describe_documents(write_table(files, "documents"))


def poi_json_flatten(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the staged category-to-coordinates JSON files into a table of POI coordinates."""
    stage = create_stage(spark, source, POI_FOLDER)
    files = json_files.read_json_files(stage, [POI_FOLDER])
    log.info("skipped POI files: %s", json_files.skipped_by_reason(files))
    return write_table(json_files.flatten_pois(files), "pois")


def geojson_point_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the point features from the staged GeoJSON files into a flat ``places`` table."""
    stage = create_stage(spark, source, MAP_FOLDER)
    features, skipped = json_files.parse_once(
        json_files.read_geojson_features(stage, MAP_FOLDER)
    )
    log.info("skipped GeoJSON files and features: %s", skipped)
    return write_table(json_files.point_features(features), "places")


def external_features_run(spark: SparkSession, source: str) -> DataFrame:
    """Count each cell's POIs in thirteen categories from the staged GeoJSON files, and write the counts to CSV."""
    centres, train = read_tables(spark, source, "hex_cells", "train_cells")
    stage = create_stage(spark, source, MAP_FOLDER)
    return run_external_features(
        stage, centres, train, scratch_folder(spark, "external")
    ).counts


def feature_table_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the train and test feature tables from the source tables and the staged POI files."""
    stage = create_stage(spark, source, POI_FOLDER)
    return refresh_feature_tables(
        CellSources.read(spark, source), stage, create_namespace(spark, "features")
    ).stacked()


def stage_to_feature_tables(spark: SparkSession, source: str) -> DataFrame:
    """Run the batch pipeline: ingest staged files into raw tables, then build the train and test feature tables."""
    stage = create_stage(spark, source, POI_FOLDER, *CSV_FOLDER_TYPES)
    raw = create_namespace(spark, "raw")
    features = create_namespace(spark, "features")
    return load_and_refresh(
        stage, read_table(spark, source, "hex_cells"), raw, features
    ).stacked()
