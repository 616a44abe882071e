"""Queries for the training log and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.functions.times import utc_date
from hexmeter.learning.learners import FOREST_DEFAULTS
from hexmeter.registry import comparison, requests
from hexmeter.registry.events import resolve_names
from hexmeter.registry.store import ModelRegistry
from hexmeter.registry.training_log import TrainingLog
from hexmeter.session import scratch_folder
from hexmeter.sources.tables import read_table, read_tables

PARSED_LOG_SQL = """
    SELECT *, try_cast(metrics AS json) AS ours, try_cast(champion_metrics AS json) AS theirs,
           try_cast(training_parameters AS json) AS request FROM model_training_log
"""

# Extract field {1} of JSON value {0} if it is a number or an integer, respectively; otherwise NULL.
JSON_NUMBER_SQL = "if(json_type({0}, {1}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast({0} ->> {1} AS double), NULL)"
JSON_INTEGER_SQL = "if(json_type({0}, {1}) IN ('BIGINT', 'UBIGINT'), try_cast({0} ->> {1} AS bigint), NULL)"
LATEST_EVENT_FIRST_SQL = "ORDER BY created_at DESC, event_id DESC"


def _split_by_month(rows: DataFrame) -> dict[str, DataFrame]:
    """Split ``rows`` into one DataFrame per UTC month of ``created_at``, oldest first."""
    month = F.trunc(utc_date("created_at"), "month")
    bounds = (
        rows.groupBy(month)
        .agg(F.unix_micros(F.min("created_at")), F.unix_micros(F.max("created_at")))
        .collect()
    )
    return {
        str(month_start): rows.filter(
            f"created_at BETWEEN timestamp_micros({min_ts}) AND timestamp_micros({max_ts})"
        )
        for month_start, min_ts, max_ts in sorted(bounds)
    }


def training_log_append(spark: SparkSession, source: str) -> DataFrame:
    """Append the training log in monthly batches, replay the last batch to simulate a restart, and return scores."""
    training_log = TrainingLog(spark, scratch_folder(spark, "training_log"))
    batches = list(
        _split_by_month(read_table(spark, source, "model_training_log")).values()
    )
    for batch in batches + batches[-1:]:
        training_log.append(batch)
    return training_log.scores()


TRAINING_LOG_APPEND_SQL = f"""
    SELECT uuid, created_at, model_name, version_name, comment, {JSON_NUMBER_SQL.format("ours", "'rmse'")} AS rmse,
           {JSON_NUMBER_SQL.format("ours", "'mae'")} AS mae, {JSON_NUMBER_SQL.format("ours", "'r2_score'")} AS r2_score,
           {JSON_NUMBER_SQL.format("theirs", "'rmse'")} AS champion_rmse,
           {JSON_NUMBER_SQL.format("request", "'test_size'")} AS test_size
    FROM ({PARSED_LOG_SQL})
"""


def training_request_validation(spark: SparkSession, source: str) -> DataFrame:
    """Validate each logged training request, applying defaults and listing invalid fields."""
    return requests.validate_requests(read_table(spark, source, "model_training_log"))


TRAINING_REQUEST_VALIDATION_SQL = rf"""
    WITH fields AS (
        SELECT uuid,
               if(regexp_full_match(request ->> 'snapshot_date', '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d'),
                  try_strptime(request ->> 'snapshot_date', '%Y-%m-%dT%H:%M:%S'), NULL) AT TIME ZONE 'UTC'
                   AS snapshot_date,
               if(json_type(request, 'model_name') = 'VARCHAR', request ->> 'model_name', NULL) AS model_name,
               CASE coalesce(json_type(request, 'feature_view_name'), '') WHEN '' THEN 'training_features'
                    WHEN 'VARCHAR' THEN request ->> 'feature_view_name' END AS feature_view_name,
               CASE coalesce(json_type(request, 'target_column'), '') WHEN '' THEN 'target'
                    WHEN 'VARCHAR' THEN request ->> 'target_column' END AS target_column,
               CASE WHEN json_type(request, 'test_size') IS NULL THEN 0.2
                    WHEN share BETWEEN 0 AND 1 THEN share END AS test_size,
               if(json_type(request, 'random_state') IS NULL, 42,
                  {JSON_INTEGER_SQL.format("request", "'random_state'")}) AS random_state,
               CASE coalesce(json_type(request, 'enable_hyperparameter_tuning'), '') WHEN '' THEN false
                    WHEN 'BOOLEAN' THEN (request ->> 'enable_hyperparameter_tuning') = 'true'
               END AS enable_hyperparameter_tuning
        FROM (SELECT uuid, request, {JSON_NUMBER_SQL.format("request", "'test_size'")} AS share
              FROM ({PARSED_LOG_SQL})))
    SELECT *, list_sort([name FOR name IN json_keys(to_json(fields)) IF json_type(to_json(fields), name) = 'NULL'])
                  AS invalid_fields,
           invalid_fields = [] AS valid
    FROM fields
"""


def training_parameter_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each run's random forest parameters: explicit values, then the champion's at the time, then defaults."""
    return requests.resolve_parameters(
        *read_tables(spark, source, "model_training_log", "registry_events")
    )


RESOLVED_PARAMETERS_SQL = ", ".join(
    f"""CASE WHEN source <> 'explicit' THEN coalesce(found.params.{name}, {default})
             WHEN (given ->> '{name}') IS NULL THEN {default}
             ELSE {JSON_INTEGER_SQL.format("given", repr(name))} END AS {name}"""
    for name, default in FOREST_DEFAULTS.items()
)
TRAINING_PARAMETER_RESOLUTION_SQL = f"""
    WITH crowned AS (
        SELECT uuid, model_name, created_at, request -> 'hyperparameters' AS given,
               (SELECT version_name FROM registry_events e
                WHERE e.model_name = run.model_name AND e.created_at <= run.created_at
                  AND kind = 'alias' AND attr_name = 'champion' {LATEST_EVENT_FIRST_SQL} LIMIT 1) AS champion
        FROM ({PARSED_LOG_SQL}) run),
    matched AS (
        SELECT *, (SELECT struct_pack(params) FROM registry_events e
                   WHERE e.model_name = run.model_name AND e.created_at <= run.created_at
                     AND kind = 'version' AND version_name = champion {LATEST_EVENT_FIRST_SQL} LIMIT 1) AS found
        FROM crowned run)
    SELECT uuid, CASE WHEN len(json_keys(given)) > 0 THEN 'explicit'
                      WHEN found IS NOT NULL THEN 'champion' ELSE 'default' END AS source, {RESOLVED_PARAMETERS_SQL},
           (n_estimators >= 1 AND max_depth >= 1 AND min_samples_split >= 2 AND min_samples_leaf >= 1) IS TRUE AS valid
    FROM matched
"""


def champion_metric_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare each logged challenger with its champion on each metric."""
    return comparison.metric_comparisons(
        read_table(spark, source, "model_training_log")
    )


CHAMPION_METRIC_COMPARISON_SQL = f"""
    SELECT uuid, metric, {JSON_NUMBER_SQL.format("ours", "metric")} AS challenger,
           {JSON_NUMBER_SQL.format("theirs", "metric")} AS champion, challenger - champion AS difference,
           regexp_matches(lower(metric), 'rmse|mae|mse') AS lower_is_better,
           if(lower_is_better, challenger < champion, challenger > champion) AS challenger_better
    FROM (SELECT *, unnest(json_keys(ours)) AS metric FROM ({PARSED_LOG_SQL})) WHERE difference IS NOT NULL
"""


def promotion_decision(spark: SparkSession, source: str) -> DataFrame:
    """Flag each logged run for promotion if it outperforms the champion on at least half of the compared metrics."""
    return comparison.promotion_decisions(
        read_table(spark, source, "model_training_log")
    )


PROMOTION_DECISION_SQL = f"""
    SELECT uuid, model_name, version_name, count(metric)::int AS metrics_compared,
           count(*) FILTER (challenger_better)::int AS challenger_wins,
           challenger_wins >= metrics_compared / 2 AS promote
    FROM model_training_log LEFT JOIN ({CHAMPION_METRIC_COMPARISON_SQL}) USING (uuid) GROUP BY 1, 2, 3
"""


def champion_promotion(spark: SparkSession, source: str) -> DataFrame:
    """In a copy of the registry, move each champion alias to the model's latest run if it qualifies for promotion."""
    registry = ModelRegistry(spark, scratch_folder(spark, "registry"))
    registry.record(read_table(spark, source, "registry_events"))
    return registry.promote_challengers(read_table(spark, source, "model_training_log"))


CHAMPION_PROMOTION_SQL = f"""
    WITH holders AS (
        SELECT model_name, list(version_name) FILTER (kind = 'version') AS registered,
               first(version_name {LATEST_EVENT_FIRST_SQL}) FILTER (kind = 'alias' AND attr_name = 'champion')
                   AS previous_champion
        FROM registry_events GROUP BY model_name),
    challengers AS (
        SELECT model_name, version_name AS challenger, promote
        FROM ({PROMOTION_DECISION_SQL}) JOIN (SELECT uuid, created_at FROM model_training_log) USING (uuid)
        QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, uuid DESC) = 1)
    SELECT model_name, previous_champion, challenger,
           if(promote AND list_contains(registered, challenger), challenger, previous_champion) AS champion,
           champion IS DISTINCT FROM previous_champion AS moved
    FROM holders FULL JOIN challengers USING (model_name)
"""


def best_run_per_model(spark: SparkSession, source: str) -> DataFrame:
    """Return the logged run with the lowest RMSE for each model."""
    return comparison.best_runs(read_table(spark, source, "model_training_log"))


BEST_RUN_PER_MODEL_SQL = f"""
    WITH runs AS ({TRAINING_LOG_APPEND_SQL})
    FROM (SELECT model_name, count(*) AS run_count, count(rmse) AS scored_count FROM runs GROUP BY model_name)
    LEFT JOIN (SELECT model_name, uuid, version_name, created_at, rmse, mae, r2_score FROM runs WHERE rmse IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY rmse, created_at, uuid) = 1)
    USING (model_name)
"""


def model_version_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each version name and alias in the registry to that version's parameters and metrics."""
    return resolve_names(read_table(spark, source, "registry_events"))


MODEL_VERSION_LOOKUP_SQL = f"""
    WITH latest AS (
        SELECT *, if(kind = 'alias', attr_name, version_name) AS ref_name FROM registry_events
        WHERE kind IN ('version', 'alias') AND version_name IS NOT NULL AND ref_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY model_name, kind, ref_name {LATEST_EVENT_FIRST_SQL}) = 1)
    FROM (SELECT model_name, kind AS ref_kind, ref_name, version_name FROM latest)
    LEFT JOIN (SELECT model_name, version_name, created_at AS registered_at, params.*, metrics.*
               FROM latest WHERE kind = 'version') USING (model_name, version_name)
"""


def model_tag_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the registry's tag and metadata events in monthly batches, and return the current values."""
    registry = ModelRegistry(spark, scratch_folder(spark, "registry"))
    for month, events in _split_by_month(
        read_table(spark, source, "registry_events")
    ).items():
        registry.record(events, batch=month, kinds=("tag", "metadata"))
    return registry.tags()


MODEL_TAG_UPSERT_SQL = f"""
    SELECT model_name, version AS version_name, tag_key, attr_value AS tag_value, created_at AS updated_at
    FROM (SELECT *, if(kind = 'tag', NULL, version_name) AS version,
                 if(kind = 'tag', '', 'meta_') || attr_name AS tag_key
          FROM registry_events WHERE kind = 'tag' OR kind = 'metadata' AND version_name IS NOT NULL)
    WHERE tag_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, version, tag_key {LATEST_EVENT_FIRST_SQL}) = 1
"""
