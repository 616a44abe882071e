"""Parquet file streams, backfills and idempotent micro-batch processing.

The job builders in this package return a ``DataStreamWriter`` that is ready to start. Set a trigger and start it
to update a table continuously, or pass it to :func:`run_available_now` from a scheduler.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hexmeter import folders
from hexmeter.schemas import SOURCE_TYPES, to_ddl
from hexmeter.sources.stored import StoredTable
from hexmeter.sources.tables import read_table

FILES_PER_BATCH = 10_000
REPLAY_BATCHES = 3

# By default, a file stream ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    input_folder: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``input_folder`` using the declared schema of the source ``table``."""
    reader = spark.readStream.schema(to_ddl(SOURCE_TYPES[table]))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    ).parquet(input_folder)


def _count_data_files(spark: SparkSession, folder: str) -> int:
    file_count = folders.count_files(spark, folder)
    return (
        file_count - 1
        if file_count > 1 and folders.exists(spark, f"{folder}/_SUCCESS")
        else file_count
    )


def replay_as_stream(
    spark: SparkSession,
    source: str,
    table: str,
    staging_folder: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a whole table as a stream of about ``num_batches`` micro-batches, for backfills.

    A folder with enough files is read in place. Any other table is first copied to a new ``staging_folder``.
    """
    folder = f"{source}/{table}.parquet"
    if _count_data_files(spark, folder) < num_batches:
        folder = staging_folder
        df = read_table(spark, source, table)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(staging_folder)
    return read_file_stream(
        spark, folder, table, math.ceil(_count_data_files(spark, folder) / num_batches)
    )


def foreach_new_batch(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Call ``write_batch`` with the rows and name of each micro-batch not yet committed to ``table``.

    The streaming checkpoint is stored inside the table's folder, so the two are moved or deleted together.
    """

    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        with table.listed_once():
            if table.has_batch(batch_name := f"batch_{batch_id}"):
                # This batch is replayed after a restart. It is already committed, but Spark must rebuild its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch_name)

    return stream_df.writeStream.option(
        "checkpointLocation", f"{table.folder}/_progress"
    ).foreachBatch(write_if_new)


def run_available_now(job: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop. The next call resumes from the checkpoint."""
    job.trigger(availableNow=True).start().awaitTermination()
