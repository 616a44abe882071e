"""Shared Spark helpers for the text operators: row keys, checkpointing and joining results back to documents.

*Documents* are any table with an integer ``doc_id`` and a string ``text``. Both may contain nulls and duplicates:
null text is treated as empty, null ids sort last, and a row is identified by its id and text together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.limits import BROADCAST_ROWS
from hexmeter.session import scratch_folder

WHITESPACE_CHARS = r"\x20\x09-\x0D"
MAX_ID = 2**63 - 1
ROW_KEY = ["id", "tag"]

# Send text to Python in small Arrow batches while checkpointing, and clean up the shuffle files afterwards.
CHECKPOINT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Checkpointed rows can be several megabytes, so keep row groups small and check their size from the first row.
CHECKPOINT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

Source = TypeVar("Source")
Built = TypeVar("Built")


def text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(value: Column) -> Column:
    """Split a string column on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(value, f"[{WHITESPACE_CHARS}]"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key() -> list[Column]:
    id_col = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return [id_col.alias("id"), F.xxhash64(id_col, text()).alias("tag")]


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select the row key and text columns, all non-null."""
    return documents.select(*row_key(), text().alias("text"))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and text, preserving null ids, for operators that process each row independently."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text().alias("text")
    )


def nest_with_row_key(documents: DataFrame) -> DataFrame:
    """Select the row key and nest all input columns in a ``row`` struct to avoid collisions with temporary columns."""
    return documents.select(*row_key(), F.struct("*").alias("row"))


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def checkpoint_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet to the shared scratch directory and read it back.

    Downstream stages can then tolerate executor loss, and upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    with _override_conf(spark, CHECKPOINT_CONF):
        df.write.options(**CHECKPOINT_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table of fixed-width keys if it is within the row limit; otherwise let it shuffle."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS.of(keys) else keys


def anti_join_by_row_key(documents: DataFrame, excluded_rows: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in ``excluded_rows``, preserving all columns."""
    keys = broadcast_if_small(
        checkpoint_to_parquet(excluded_rows.select(*ROW_KEY), "unwanted")
    )
    return nest_with_row_key(documents).join(keys, ROW_KEY, "left_anti").select("row.*")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter for tasks that calls ``factory`` on it once per Python worker."""
    broadcast_cache = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        if "built" not in broadcast_cache.value:
            broadcast_cache.value["built"] = factory(broadcast_cache.value["source"])
        return broadcast_cache.value["built"]

    return get_or_create
