"""Training request validation and random forest hyperparameter resolution."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmeter.functions.json_values import (
    as_boolean,
    as_integer,
    as_number,
    as_object,
    as_string,
    get_member,
)
from hexmeter.functions.times import parse_utc
from hexmeter.learning.learners import DEFAULT_SEED, FOREST_DEFAULTS, PARAM_MINIMUMS
from hexmeter.learning.splits import HOLDOUT_FRACTION
from hexmeter.operators.columns import add_optimizer_barrier
from hexmeter.operators.ordered import as_of_join
from hexmeter.registry.comparison import with_variants
from hexmeter.registry.events import CHAMPION, EVENT_ORDER, VERSION_KEY

_TIME_FORMAT = "%Y-%m-%dT%H:%M:%S"

_FIELD_TYPES = {
    "snapshot_date": datetime,
    "model_name": str,
    "feature_view_name": str,
    "target_column": str,
    "test_size": float | int,
    "random_state": int,
    "enable_hyperparameter_tuning": bool,
    "tuning_params": dict | None,
    "hyperparameters": dict | None,
    "tags": dict | None,
    "description": str | None,
}


@dataclass(frozen=True)
class TrainingRequest:
    """Configuration for a training run, validated on construction. A naive ``snapshot_date`` is treated as UTC.

    ``hyperparameters`` override the champion's. ``tuning_params`` may specify the number of folds as ``cv`` and the
    metric to optimise as ``scoring``. ``tags`` are set on the model.
    """

    snapshot_date: datetime
    model_name: str
    feature_view_name: str = "training_features"
    target_column: str = "target"
    test_size: float = HOLDOUT_FRACTION
    random_state: int = DEFAULT_SEED
    enable_hyperparameter_tuning: bool = False
    tuning_params: dict[str, Any] | None = None
    hyperparameters: dict[str, Any] | None = None
    tags: dict[str, str] | None = None
    description: str | None = None

    def __post_init__(self) -> None:
        invalid_fields = {
            name
            for name, value in vars(self).items()
            if not isinstance(value, _FIELD_TYPES[name])
            or isinstance(value, bool) != (_FIELD_TYPES[name] is bool)
        }
        if "test_size" not in invalid_fields and not 0 <= self.test_size <= 1:
            invalid_fields.add("test_size")
        if invalid_fields:
            raise ValueError(
                f"invalid fields in the training request: {sorted(invalid_fields)}"
            )

    @classmethod
    def from_json(cls, text: str) -> TrainingRequest:
        """Parse a JSON object whose ``snapshot_date`` is an ISO 8601 timestamp. Unknown keys are ignored."""
        payload = json.loads(text)
        fields = {
            name: payload[name]
            for name in _FIELD_TYPES
            if isinstance(payload, dict) and name in payload
        }
        try:
            fields["snapshot_date"] = datetime.fromisoformat(
                fields.get("snapshot_date")
            )
        except (TypeError, ValueError):
            fields["snapshot_date"] = None
        return cls(**{"model_name": None, **fields})

    def to_json(self) -> str:
        timestamp = (
            self.snapshot_date.astimezone(UTC)
            if self.snapshot_date.tzinfo
            else self.snapshot_date
        )
        return json.dumps(
            asdict(self) | {"snapshot_date": timestamp.strftime(_TIME_FORMAT)},
            sort_keys=True,
        )


def _as_fraction(value: Column) -> Column:
    return F.when(as_number(value).between(0, 1), as_number(value))


_FIELD_PARSERS = {
    "snapshot_date": lambda value: parse_utc(as_string(value), "T"),
    "model_name": as_string,
    "feature_view_name": as_string,
    "target_column": as_string,
    "test_size": _as_fraction,
    "random_state": as_integer,
    "enable_hyperparameter_tuning": as_boolean,
}


def parse_request_fields(log: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``uuid`` and the named scalar fields of each logged request: the default if missing, null if invalid."""

    def parse_field(name: str) -> Column:
        raw_value = get_member(F.col("training_parameters"), name)
        default = getattr(TrainingRequest, name, None)
        return (
            F.when(raw_value.isNull(), default)
            .otherwise(_FIELD_PARSERS[name](raw_value))
            .alias(name)
        )

    return add_optimizer_barrier(
        with_variants(log, ["uuid"], "training_parameters").select(
            "uuid", *map(parse_field, names)
        )
    )


def validate_requests(log: DataFrame) -> DataFrame:
    """Return all fields from :func:`parse_request_fields`, plus an ``invalid_fields`` array and a ``valid`` flag."""
    requests = parse_request_fields(log, _FIELD_PARSERS)
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in sorted(_FIELD_PARSERS)
    )
    checked_requests = requests.selectExpr(
        "*", f"array_compact(array({null_checks})) AS invalid_fields"
    )
    return checked_requests.selectExpr("*", "size(invalid_fields) = 0 AS valid")


def resolve_parameters(log: DataFrame, events: DataFrame) -> DataFrame:
    """Return each logged run's random forest hyperparameters, their ``source`` and a ``valid`` flag.

    Use the request's hyperparameters if it has any, otherwise those of the champion at the time, or the defaults.
    """
    requested_params = get_member(F.col("training_parameters"), "hyperparameters")

    def parse_param(name: str) -> Column:
        value = get_member(requested_params, name)
        is_missing = value.isNull() | F.is_variant_null(value)
        return (
            F.when(is_missing, FOREST_DEFAULTS[name])
            .otherwise(as_integer(value))
            .alias(name)
        )

    explicit_params = F.when(
        F.size(as_object(requested_params)) > 0,
        F.struct(*map(parse_param, FOREST_DEFAULTS)),
    )
    requests = with_variants(
        log, ["uuid", "model_name", "created_at"], "training_parameters"
    )
    runs = requests.withColumn("explicit", explicit_params).drop("training_parameters")

    promotions = events.filter(f"kind = 'alias' AND attr_name = '{CHAMPION}'")
    promotions = promotions.selectExpr(
        "model_name", *EVENT_ORDER, "struct(version_name) AS champion"
    )
    runs = as_of_join(
        runs, promotions, ["model_name"], "created_at", "uuid", "event_id", "champion"
    )
    runs = runs.select("*", "champion.version_name").drop("champion")
    registrations = events.filter("kind = 'version'").selectExpr(
        *VERSION_KEY, *EVENT_ORDER, "struct(params) AS found"
    )
    runs = as_of_join(
        runs, registrations, VERSION_KEY, "created_at", "uuid", "event_id", "found"
    )

    source = "CASE WHEN explicit IS NOT NULL THEN 'explicit' WHEN found IS NOT NULL THEN 'champion' ELSE 'default' END"
    values = [
        f"if(explicit IS NULL, coalesce(found.params.{name}, {default}), explicit.{name}) AS {name}"
        for name, default in FOREST_DEFAULTS.items()
    ]
    in_bounds = " AND ".join(
        f"{name} >= {minimum}" for name, minimum in PARAM_MINIMUMS.items()
    )
    return runs.selectExpr("uuid", f"{source} AS source", *values).selectExpr(
        "*", f"({in_bounds}) IS TRUE AS valid"
    )
