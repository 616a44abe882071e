"""The feature store: entities, versioned feature views, and labelled datasets built from them.

A version is a Parquet folder plus a small JSON descriptor. The descriptor is written last and is immutable,
so registering a version is atomic and idempotent.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hexmeter import folders
from hexmeter.operators.columns import require_column
from hexmeter.operators.joins import lookup_join
from hexmeter.schemas import quoted
from hexmeter.session import make_unique_name

log = logging.getLogger(__name__)

_CATALOG_SCHEMA = """
    kind string, name string, version string, entity string, keys array<string>, description string,
    label_columns array<string>, views array<string>
"""


class FeatureStore:
    """A feature store rooted at ``folder``, which is created if missing. Names and versions are case-insensitive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        folders.create(spark, f"{folder}/catalog")

    def _descriptor(self, kind: str, *name: str) -> str:
        if not all(re.fullmatch(r"\w[\w.-]*", part) for part in name):
            raise ValueError(
                f"names and versions may hold only letters, digits, '_', '.' and '-': {name}"
            )
        return f"{self.folder}/catalog/{'@'.join((kind, *name)).lower()}.json"

    def _describe(self, kind: str, *name: str) -> dict[str, Any]:
        if not folders.exists(
            self.spark, descriptor_path := self._descriptor(kind, *name)
        ):
            raise LookupError(f"unknown {kind} {' '.join(name)}")
        return folders.read_json(self.spark, descriptor_path)

    def _read(self, kind: str, name: str, version: str) -> DataFrame:
        entry = self._describe(kind, name, version)
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            f"{self.folder}/{entry['data']}"
        )

    def _publish(
        self,
        kind: str,
        name: str,
        version: str,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None,
        **metadata: Any,
    ) -> DataFrame:
        if folders.exists(
            self.spark, descriptor_path := self._descriptor(kind, name, version)
        ):
            log.info("%s %s %s is already registered", kind, name, version)
            return self._read(kind, name, version)
        data_path = f"{kind}s/{name.lower()}/{make_unique_name(version.lower())}"
        rows.write.parquet(f"{self.folder}/{data_path}")
        written = self.spark.read.schema(rows.schema).parquet(
            f"{self.folder}/{data_path}"
        )
        if check:
            check(written)
        entry = {
            "kind": kind,
            "name": name,
            "version": version,
            "data": data_path,
            "schema": rows.schema.jsonValue(),
        }
        folders.write_json(self.spark, descriptor_path, entry | metadata)
        return written

    def register_entity(self, name: str, keys: Sequence[str]) -> None:
        """Register an entity and the key columns that identify it."""
        if not folders.exists(
            self.spark, descriptor_path := self._descriptor("entity", name)
        ):
            folders.write_json(
                self.spark,
                descriptor_path,
                {"kind": "entity", "name": name, "keys": list(keys)},
            )
        elif self._describe("entity", name)["keys"] != list(keys):
            raise ValueError(f"entity {name} is already registered with other keys")

    def register_view(
        self,
        name: str,
        version: str,
        entity: str,
        rows: DataFrame,
        description: str = "",
    ) -> DataFrame:
        """Store ``rows`` as a feature view version and return it. Duplicate entity keys raise ``ValueError``."""
        keys = [
            require_column(rows, key)
            for key in self._describe("entity", entity)["keys"]
        ]

        def validate_unique_keys(df: DataFrame) -> None:
            duplicate_key = (
                df.groupBy(*keys).count().filter("count > 1").drop("count").head()
            )
            if duplicate_key is not None:
                raise ValueError(
                    f"view {name} repeats the key {duplicate_key.asDict()}"
                )

        return self._publish(
            "view",
            name,
            version,
            rows,
            validate_unique_keys,
            entity=entity,
            keys=keys,
            description=description,
        )

    def read_view(self, name: str, version: str, limit: int | None = None) -> DataFrame:
        rows = self._read("view", name, version)
        return rows if limit is None else rows.limit(limit)

    def generate_dataset(
        self,
        name: str,
        version: str,
        spine: DataFrame,
        views: Sequence[tuple[str, str]],
        label_columns: Sequence[str],
    ) -> DataFrame:
        """Join features from the ``(name, version)`` views onto ``spine``, then store and return the dataset.

        Raises ``ValueError`` if feature names collide across views or with a spine column.
        """
        labels = [require_column(spine, label) for label in label_columns]
        columns, tables_by_keys = list(spine.columns), {}
        for view in views:
            keys = self._describe("view", *view)["keys"]
            rows = self.read_view(*view)
            columns += rows.drop(*keys).columns
            tables_by_keys.setdefault(tuple(keys), []).append(rows)
        duplicate_columns = sorted(
            column
            for column, count in Counter(map(str.lower, columns)).items()
            if count > 1
        )
        if duplicate_columns:
            raise ValueError(f"the feature names {duplicate_columns} clash")

        # Join the views to the distinct keys on one partitioning, so the possibly skewed spine is joined only once.
        for keys, tables in tables_by_keys.items():
            features = spine.select(*keys).distinct()
            for table in tables:
                features = features.join(table, list(keys), "left")
            spine = lookup_join(spine, features, keys)
        metadata = {
            "label_columns": labels,
            "views": [" ".join(view) for view in views],
        }
        return self._publish(
            "dataset",
            name,
            version,
            spine.selectExpr(*map(quoted, columns)),
            None,
            **metadata,
        )

    def read_dataset(self, name: str, version: str) -> DataFrame:
        return self._read("dataset", name, version)

    def catalog(self) -> DataFrame:
        """Return one row per entity, view version and dataset version."""
        return self.spark.read.schema(_CATALOG_SCHEMA).json(f"{self.folder}/catalog")
