"""Shared helpers for the built-in queries: input loaders and scratch output locations."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.features.cells import distinct_cells, with_centres
from hexmeter.features.snapshots import get_snapshot_as_of
from hexmeter.learning.models import Model
from hexmeter.schemas import LABEL, MEASURE_COLUMNS
from hexmeter.session import scratch_folder, make_unique_name
from hexmeter.sources.stage import Stage
from hexmeter.sources.stored import Namespace, StoredTable
from hexmeter.sources.tables import read_table, read_tables

SNAPSHOT_DATE = datetime(2026, 3, 4, tzinfo=UTC)


def load_all_cells(spark: SparkSession, source: str) -> DataFrame:
    return distinct_cells(*read_tables(spark, source, "train_cells", "test_cells"))


def placed_cells(spark: SparkSession, source: str, how: str = "inner") -> DataFrame:
    return with_centres(
        load_all_cells(spark, source), read_table(spark, source, "hex_cells"), how
    )


def load_feature_snapshot(
    spark: SparkSession, source: str, as_of: datetime = SNAPSHOT_DATE
) -> DataFrame:
    return get_snapshot_as_of(read_table(spark, source, "feature_history"), as_of)


def load_snapshot_cells(
    spark: SparkSession, source: str, weeks_back: int = 0
) -> DataFrame:
    """Load training data: each cell's label, activity and counts as of ``weeks_back`` weeks before the snapshot."""
    cells = load_feature_snapshot(
        spark, source, SNAPSHOT_DATE - timedelta(weeks=weeks_back)
    )
    return cells.selectExpr("hex_id", LABEL, *MEASURE_COLUMNS)


def save_and_reload_model(spark: SparkSession, model: Model) -> Model:
    folder = scratch_folder(spark, "model")
    model.save(folder)
    return Model.load(spark, folder)


def create_stage(spark: SparkSession, source: str, *subfolders: str) -> Stage:
    """Create a stage from the uploads in ``staged_files``, filtered to ``subfolders`` if any are given."""
    uploads = read_table(spark, source, "staged_files")
    selected_uploads = (
        uploads.filter(F.col("folder").isin(*subfolders)) if subfolders else uploads
    )
    return Stage(spark, scratch_folder(spark, "stage")).put(selected_uploads)


def create_namespace(spark: SparkSession, purpose: str) -> Namespace:
    return Namespace(spark, make_unique_name(purpose), scratch_folder(spark, purpose))


def write_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table with evenly sized files, and read it back."""
    table = StoredTable(df.sparkSession, scratch_folder(df.sparkSession, purpose))
    table.replace(df.hint("rebalance"))
    return table.read()
