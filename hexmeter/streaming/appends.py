"""Append-only streaming jobs that ingest staged CSV files and score incoming feature rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hexmeter import folders
from hexmeter.functions.numeric import clip
from hexmeter.learning.models import Model
from hexmeter.limits import ROWS_PER_TASK
from hexmeter.schemas import to_ddl, quoted
from hexmeter.session import checkpoint, checkpoint_and_count
from hexmeter.sources.csv_files import (
    REJECTED_SCHEMA,
    copy_by_name,
    read_csv_files,
    get_rejected_records,
)
from hexmeter.sources.stage import FILES_SCHEMA, Stage
from hexmeter.sources.stored import StoredTable
from hexmeter.streaming.arrivals import MAX_FILE_AGE, FILES_PER_BATCH, foreach_new_batch


def register_new_files(
    stage: Stage,
    subfolder: str,
    manifest_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Record unregistered files in new Parquet manifests, with up to ``files_per_batch`` files per manifest."""
    folders.create(stage.spark, manifest_folder)
    registered_df = stage.spark.read.schema(FILES_SCHEMA).parquet(manifest_folder)
    new_files_df, count = checkpoint_and_count(
        stage.files([subfolder]).join(registered_df, "file_path", "left_anti")
    )
    if count:
        writer = new_files_df.repartition(
            math.ceil(count / ROWS_PER_TASK.of(new_files_df))
        ).write
        writer.option("maxRecordsPerFile", files_per_batch).parquet(
            manifest_folder, mode="append"
        )


def build_stage_load_job(
    stage: Stage,
    subfolder: str,
    column_types: Mapping[str, str],
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> tuple[StoredTable, StoredTable, DataStreamWriter]:
    """Build a job that loads each CSV file in a subfolder once. Returns the accepted table, rejected table and job.

    Spark's file source ignores names that start with a dot or an underscore, so the job streams the manifests
    in ``<folder>/notices`` instead, and each micro-batch reads only the files in its manifest. Existing files are
    registered here; call :func:`register_new_files` to make later ones available to a running job.
    """
    table = StoredTable(
        stage.spark,
        f"{folder}/accepted",
        to_ddl({"file_path": "string", **column_types}),
    )
    rejected_table = StoredTable(stage.spark, f"{folder}/rejected", REJECTED_SCHEMA)

    def load_batch(files_df: DataFrame, batch: str) -> None:
        parsed_df = checkpoint(read_csv_files(stage, files_df))
        rejected_table.append(get_rejected_records(parsed_df).hint("rebalance"), batch)
        table.append(
            copy_by_name(parsed_df, column_types, path_column="file_path").hint(
                "rebalance"
            ),
            batch,
        )

    register_new_files(stage, subfolder, f"{folder}/notices", files_per_batch)
    reader = stage.spark.readStream.schema(FILES_SCHEMA).options(
        maxFilesPerTrigger=1, maxFileAge=MAX_FILE_AGE
    )
    return (
        table,
        rejected_table,
        foreach_new_batch(reader.parquet(f"{folder}/notices"), table, load_batch),
    )


def build_scoring_job(
    stream_df: DataFrame,
    model: Model,
    folder: str,
    passthrough_cols: Sequence[str] = ("row_id", "hex_id", "refreshed_at"),
) -> tuple[StoredTable, DataStreamWriter]:
    """Build a job that scores each row and appends ``passthrough_cols`` and the ``prediction``, clipped to [0, 1]."""
    table = StoredTable(
        stream_df.sparkSession,
        folder,
        stream_df.selectExpr(*passthrough_cols, "0D AS prediction").schema,
    )

    def score_batch(batch_df: DataFrame, batch: str) -> None:
        table.append(
            model.predict(batch_df).select(
                *passthrough_cols, clip("prediction").alias("prediction")
            ),
            batch,
        )

    features_df = model.with_absent_features(stream_df).selectExpr(
        *passthrough_cols, *map(quoted, model.features)
    )
    return table, foreach_new_batch(features_df, table, score_batch)
