"""Append-only training log with one entry per training attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.evaluation.metrics import METRICS
from hexmeter.functions.json_values import as_number, get_member, parse_json
from hexmeter.operators.ranking import get_latest_per_key
from hexmeter.schemas import to_ddl
from hexmeter.sources.stored import StoredTable

ENTRY_TYPES = {
    "uuid": "string",
    "created_at": "timestamp",
    "model_name": "string",
    "version_name": "string",
    "metrics": "variant",
    "training_parameters": "variant",
    "champion_version_name": "string",
    "champion_metrics": "variant",
    "comparison_metrics": "variant",
    "potential_challenger_promoted": "boolean",
    "comment": "string",
}

_DEFAULTS = {
    "uuid": "uuid()",
    "created_at": "current_timestamp()",
    "potential_challenger_promoted": "false",
}


class TrainingLog:
    """Training log stored in ``folder``. It is empty until the first entries are appended."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = StoredTable(spark, folder, to_ddl(ENTRY_TYPES))

    def append(self, entries: DataFrame) -> None:
        """Append entries whose ``uuid`` is not yet logged, so retrying an interrupted batch is idempotent.

        JSON strings are parsed into variants; invalid JSON is kept as a variant string. Missing columns default to a
        new UUID, the current timestamp, false or null.
        """
        dtypes, columns = dict(entries.dtypes), []
        for name, data_type in ENTRY_TYPES.items():
            value = (
                F.col(name) if name in dtypes else F.expr(_DEFAULTS.get(name, "NULL"))
            )
            parsed = (
                [parse_json(value)]
                if (data_type, dtypes.get(name)) == ("variant", "string")
                else []
            )
            columns.append(F.coalesce(*parsed, value.cast(data_type)).alias(name))
        if "uuid" in dtypes:
            entries = get_latest_per_key(
                entries,
                ["uuid"],
                [name for name in dtypes if dtypes[name] != "variant"],
            )
            entries = entries.join(self.read().select("uuid"), "uuid", "left_anti")
        self._table.append(entries.select(*columns))

    def read(self) -> DataFrame:
        return self._table.read()

    def has_entry(self, uuid: str) -> bool:
        return not self.read().filter(F.col("uuid") == uuid).isEmpty()

    def scores(self) -> DataFrame:
        """Return each entry with its metrics, champion RMSE and requested ``test_size`` as numeric columns."""
        fields = {name: ("metrics", name) for name in METRICS}
        fields |= {
            "champion_rmse": ("champion_metrics", "rmse"),
            "test_size": ("training_parameters", "test_size"),
        }
        numeric_cols = [
            as_number(get_member(F.col(column), key)).alias(name)
            for name, (column, key) in fields.items()
        ]
        return self.read().select(
            "uuid", "created_at", "model_name", "version_name", "comment", *numeric_cols
        )
