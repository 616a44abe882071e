"""Parquet output tables with atomic writes.

Each write goes to a new folder and is committed by a marker file, so readers never see a partial write and
a job can read the table it is updating. Nothing is ever deleted: :meth:`StoredTable.retired_folders` lists
obsolete folders for cleanup under the deployment's retention policy. Each table supports only one writer
at a time.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexmeter import folders
from hexmeter.operators.ranking import get_latest_per_key
from hexmeter.operators.statistics import sum_per_key
from hexmeter.schemas import to_ddl, quoted, text_literal
from hexmeter.session import is_local_mode, create_small_dataframe, make_unique_name

_WHOLE, _PART, _MERGED = "whole", "part", "since"


def _to_safe_file_name(batch: str) -> str:
    return (
        batch
        if re.fullmatch(r"\w{0,64}", batch, re.ASCII)
        else hashlib.sha256(batch.encode()).hexdigest()
    )


def _parse_write_number(write: str) -> int:
    return int(write.partition("-")[0])


def _parse_first_write_number(write: str) -> int:
    """Return the sequence number of the earliest write that ``write`` covers, or 0 for a full overwrite."""
    write_type = write.split("-")[1].partition("_")[0]
    return (
        0
        if write_type == _WHOLE
        else (
            _parse_write_number(write)
            if write_type == _PART
            else int(write_type.removeprefix(_MERGED))
        )
    )


class StoredTable:
    """A table in ``folder`` that supports overwrite and append. Given a ``schema``, it reads as empty until written.

    Compaction is tiered: every ``compact_after`` writes in a tier are merged into one write in the next. Both the
    number of times a row is rewritten and the number of folders per read therefore grow only logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        compact_after: int = 32,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.compact_after = compact_after
        self._declared, self._listed = schema, None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the list of committed writes within this context. This is safe because there is only one writer."""
        previous_listing, self._listed = self._listed, self._newest_writes()
        try:
            yield
        finally:
            self._listed = previous_listing

    def _newest_writes(self) -> list[str]:
        return (
            folders.names_backwards(self.spark, f"{self.folder}/_writes")
            if self._listed is None
            else self._listed
        )

    def _current_writes(self) -> list[str]:
        """Return the writes that have not been superseded, newest first."""
        active_writes = []
        for name in self._newest_writes():
            if not active_writes or _parse_write_number(
                name
            ) < _parse_first_write_number(active_writes[-1]):
                active_writes.append(name)
        return active_writes

    def _next_number(self) -> int:
        return max(map(_parse_write_number, self._newest_writes()[:1]), default=0) + 1

    def _write(self, rows: DataFrame, write_type: str, batch: str = "") -> str:
        with self.listed_once():
            name = f"{self._next_number():010d}-{make_unique_name(write_type)}-{_to_safe_file_name(batch)}"
            rows.write.parquet(f"{self.folder}/{name}")
            folders.write_json(
                self.spark, f"{self.folder}/_writes/{name}", rows.schema.jsonValue()
            )
            self._listed.insert(0, name)
        return f"{self.folder}/{name}"

    def has_batch(self, batch: str) -> bool:
        suffix = f"-{_to_safe_file_name(batch)}"
        return any(name.endswith(suffix) for name in self._newest_writes())

    def replace(self, rows: DataFrame) -> str:
        """Overwrite the table with ``rows`` and return the new data folder."""
        return self._write(rows, _WHOLE)

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append ``rows``, unless the named ``batch`` has already been committed."""
        with self.listed_once():
            if not (batch and self.has_batch(batch)):
                self._write(rows, _PART, batch or "")
                self._compact_if_due()

    def _compact_if_due(self) -> None:
        def get_tier(write: str) -> int:
            return int(
                math.log(
                    _parse_write_number(write) - _parse_first_write_number(write) + 1,
                    self.compact_after,
                )
            )

        while True:
            appends = [
                write
                for write in self._current_writes()
                if _parse_first_write_number(write)
            ]
            candidates = list(
                takewhile(
                    lambda write: get_tier(write) <= get_tier(appends[0]), appends
                )
            )
            if len(candidates) < self.compact_after:
                return
            self._write(
                self._read(candidates).hint("rebalance"),
                f"{_MERGED}{_parse_first_write_number(candidates[-1])}",
            )

    def read(self) -> DataFrame:
        return self._read(self._current_writes())

    def _read(self, writes: Sequence[str]) -> DataFrame:
        if not writes and self._declared is None:
            raise LookupError(f"no table has been written to {self.folder}")
        if not writes:
            return create_small_dataframe(self.spark, [], self._declared)
        schema = StructType.fromJson(
            folders.read_json(self.spark, f"{self.folder}/_writes/{writes[0]}")
        )
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder}/{name}" for name in writes]
        )

    def compact(self) -> None:
        """Rewrite the table as one folder of evenly sized files."""
        self.replace(self.read().hint("rebalance"))

    def retired_folders(self) -> list[str]:
        """List the data folders of superseded and uncommitted writes."""
        active_writes = set(self._current_writes())
        names = folders.names_backwards(self.spark, self.folder)
        return [
            f"{self.folder}/{name}"
            for name in names
            if name not in active_writes and re.match(r"\d+-\w+_\w+-", name)
        ]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only its own rows, so its cost doesn't depend on the table's size. Reads deduplicate by key,
    keeping the row with the highest ``order`` values and breaking ties by latest write. The table is compacted
    every ``compact_after`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        schema: StructType | str | None = None,
        compact_after: int = 32,
    ) -> None:
        super().__init__(spark, folder, schema, compact_after)
        self.keys, self.order = list(keys), list(order)

    def _write(self, rows: DataFrame, write_type: str, batch: str = "") -> str:
        return super()._write(
            rows.withColumn("_write", F.lit(self._next_number())), write_type, batch
        )

    def upsert(self, rows: DataFrame, batch: str | None = None) -> None:
        """Insert or update ``rows``, which must have unique keys. Idempotent when a ``batch`` name is given."""
        self.append(rows, batch)

    def _compact_if_due(self) -> None:
        if len(self._current_writes()) > self.compact_after:
            self.compact()

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        return get_latest_per_key(versions_df, self.keys, [*self.order, "_write"])

    def _read(self, writes: Sequence[str]) -> DataFrame:
        versions_df = super()._read(writes)
        return (self._merged(versions_df) if len(writes) > 1 else versions_df).drop(
            "_write"
        )


class SumTable(KeyedTable):
    """A keyed table that sums the upserted values of each column per key."""

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        return sum_per_key(
            versions_df, self.keys, versions_df.drop(*self.keys, "_write").columns
        )


class MinTable(KeyedTable):
    """A keyed table that keeps the minimum upserted value of each column per key."""

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        value_cols = versions_df.drop(*self.keys, "_write").columns
        return versions_df.groupBy(*self.keys).agg(
            *[F.min(quoted(name)).alias(name) for name in value_cols]
        )


class Namespace:
    """A catalog namespace, created if it doesn't exist, whose tables are overwritten in full.

    The old table stays readable until the new data is fully written; the catalog then points to the new location.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark, self.name = spark, name
        if not (location or is_local_mode(spark) or spark.catalog.databaseExists(name)):
            if (
                spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
                == f"file:{Path('spark-warehouse').absolute()}"
            ):
                raise RuntimeError(
                    "set spark.sql.warehouse.dir to a folder that all executors share"
                )
        location_clause = (
            f"LOCATION {text_literal(folders.qualify_path(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(name)} {location_clause}")
        self.location = dict(spark.sql(f"DESCRIBE NAMESPACE {quoted(name)}").collect())[
            "Location"
        ]

    def _qualified(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite ``table`` with ``rows``, and return it as a DataFrame.

        Raises ``ValueError`` for a managed table, because replacing it would delete its files.
        """
        name = self._qualified(table)
        catalog = self.spark.catalog
        table_exists = catalog.tableExists(name)
        if table_exists and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; drop it first or choose another name"
            )
        location = text_literal(
            StoredTable(self.spark, f"{self.location}/{table}.versions").replace(rows)
        )
        if table_exists and self.read(table).dtypes == rows.dtypes:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            if table_exists:
                self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(dict(rows.dtypes))}) USING parquet LOCATION {location}"
            )
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def tables(self) -> list[str]:
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)
