"""CLI with one subcommand per job. Options come from the job's parameters and help text from its docstring."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hexmeter.evaluation.predictions import blend
from hexmeter.features.cells import CellSources
from hexmeter.features.regions import REGION_RESOLUTION, parent_id
from hexmeter.features.store import FeatureStore
from hexmeter.operators.hex_grid import with_cell_centre
from hexmeter.plans.external_features import (
    read_landmarks,
    read_place_counts,
    run_external_features,
)
from hexmeter.plans.feature_refresh import load_and_refresh, refresh_feature_tables
from hexmeter.plans.feature_service import FeatureSetRequest, run_feature_service
from hexmeter.plans.feature_store_setup import (
    register_training_view,
    set_up_feature_store,
)
from hexmeter.plans.ingestion import ingest_raw_tables
from hexmeter.plans.model_study import run_model_study, study_own_places
from hexmeter.plans.scoring import write_submission
from hexmeter.plans.training_run import run_training, train_from_view
from hexmeter.queries.catalog import get_builtin_queries
from hexmeter.queries.workspace import load_all_cells, placed_cells
from hexmeter.registry.events import CHAMPION
from hexmeter.registry.requests import TrainingRequest
from hexmeter.registry.store import ModelRegistry
from hexmeter.registry.training_log import TrainingLog
from hexmeter.schemas import CSV_FOLDER_TYPES, text_literal
from hexmeter.session import build_session
from hexmeter.sources.stage import Stage
from hexmeter.sources.stored import Namespace
from hexmeter.sources.tables import load_table, read_table, write_csv
from hexmeter.streaming import appends, views
from hexmeter.streaming.arrivals import run_available_now, read_file_stream


def ingest(spark: SparkSession, stage: str, raw: str = "raw") -> None:
    """Load the staged CSV files into typed tables in the RAW namespace."""
    ingest_raw_tables(Stage(spark, stage), Namespace(spark, raw))


def cell_grid(spark: SparkSession, source: str, output: str) -> None:
    """Build the hex_cells table from the train and test cell ids that belong to the public grid.

    The table also includes the region-level parent cells, whose centres are used to measure distances.
    """
    cells = load_all_cells(spark, source)
    parents = cells.select(parent_id(REGION_RESOLUTION).alias("hex_id")).distinct()
    grid = with_cell_centre(cells).union(with_cell_centre(parents, REGION_RESOLUTION))
    grid.filter(F.col("lat").isNotNull()).drop("on_face").write.parquet(output)


def refresh(
    spark: SparkSession, source: str, stage: str, features: str = "features"
) -> None:
    """Rebuild the train and test feature tables from the source tables and the staged POI files."""
    refresh_feature_tables(
        CellSources.read(spark, source), Stage(spark, stage), Namespace(spark, features)
    )


def ingest_and_refresh(
    spark: SparkSession,
    source: str,
    stage: str,
    raw: str = "raw",
    features: str = "features",
) -> None:
    """Run the full batch pipeline from staged files to feature tables, using the cell centres in SOURCE."""
    centres = read_table(spark, source, "hex_cells")
    load_and_refresh(
        Stage(spark, stage), centres, Namespace(spark, raw), Namespace(spark, features)
    )


def feature_store(
    spark: SparkSession, source: str, store: str, version: str = "v1"
) -> None:
    """Register the cell entity, the three standard views, the training dataset and the training view."""
    pois = read_table(spark, source, "poi_coordinates")
    set_up_feature_store(
        FeatureStore(spark, store), CellSources.read(spark, source), pois, version
    )
    register_training_view(FeatureStore(spark, store), version)


def feature_set(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    columns: str,
    target: str | None = None,
    time_column: str | None = None,
    lat_column: str | None = None,
    lon_column: str | None = None,
    features: str = "features",
) -> None:
    """Save a table's comma-separated COLUMNS, which may include time parts and POI distances, as table OUTPUT."""
    request = FeatureSetRequest(
        table, output, columns.split(","), target, time_column, lat_column, lon_column
    )
    report = run_feature_service(source, Namespace(spark, features), request)
    if report.errors:
        raise SystemExit(f"{report.status}: {'; '.join(report.errors)}")


def external_features(
    spark: SparkSession,
    source: str,
    stage: str,
    output: str,
    centres: str = "hex_cells",
) -> None:
    """Convert the staged GeoJSON files to CSVs of per-cell place counts and landmark coordinates.

    Cells come from the CENTRES table, or from the public hexagon grid if that option is empty.
    """
    grid = read_table(spark, source, centres) if centres else None
    run_external_features(
        Stage(spark, stage), grid, read_table(spark, source, "train_cells"), output
    )


def study(spark: SparkSession, source: str, output: str) -> None:
    """Compare and tune models on the source tables, then write the best model and its predictions."""
    run_model_study(
        CellSources.read(spark, source),
        read_table(spark, source, "poi_coordinates"),
        output,
    )


def study_places(
    spark: SparkSession, source: str, landmarks: str, counts: str, output: str
) -> None:
    """Run the model study on custom LANDMARKS and per-cell COUNTS CSVs, such as those from external-features."""
    places = read_landmarks(spark, landmarks), read_place_counts(spark, counts)
    study_own_places(CellSources.read(spark, source), *places, output)


def train(
    spark: SparkSession,
    source: str,
    request: str,
    registry: str,
    view_version: str | None = None,
    dataset_version: str | None = None,
    attempt: str = "",
) -> None:
    """Train, compare, register and log a random forest for a JSON REQUEST.

    The request's view name refers to a table in SOURCE. With VIEW_VERSION or DATASET_VERSION, it refers instead to a
    view or dataset in the feature store at SOURCE.
    """
    training_request = TrainingRequest.from_json(request)
    registry_and_log = ModelRegistry(spark, registry), _training_log(spark, registry)
    if view_version:
        train_from_view(
            training_request,
            FeatureStore(spark, source),
            view_version,
            *registry_and_log,
            attempt,
        )
    elif dataset_version:
        dataset = FeatureStore(spark, source).read_dataset(
            training_request.feature_view_name, dataset_version
        )
        run_training(
            training_request,
            dataset,
            *registry_and_log,
            f"dataset {dataset_version.lower()} {attempt}",
        )
    else:
        run_training(
            training_request,
            load_table(spark, source, training_request.feature_view_name),
            *registry_and_log,
            attempt,
        )


def promote(spark: SparkSession, registry: str) -> None:
    """Promote each model's latest logged run to champion if it meets the promotion criteria."""
    ModelRegistry(spark, registry).promote_challengers(
        _training_log(spark, registry).read()
    ).filter("moved").show()


def score(
    spark: SparkSession,
    source: str,
    table: str,
    registry: str,
    model: str,
    output: str,
    version: str = CHAMPION,
) -> None:
    """Score every row of a feature table with a registered model and write the predictions as CSV."""
    loaded_model = ModelRegistry(spark, registry).load(model, version)
    write_submission(loaded_model, load_table(spark, source, table), output, model)


def blend_runs(spark: SparkSession, source: str, output: str) -> None:
    """Write the standard ensemble of the stored prediction runs as CSV."""
    print(
        write_csv(
            blend(read_table(spark, source, "run_predictions")),
            output,
            "output_ensemble",
        )
    )


def follow(
    spark: SparkSession,
    view: str,
    inbox: str,
    output: str,
    source: str | None = None,
    every: str | None = None,
) -> None:
    """Incrementally update a VIEW (activity, weekly, latest, places or distances) from new Parquet files in INBOX.

    The places and distances views read their cells from SOURCE, which they require. The job processes the available
    files and stops, unless EVERY sets a trigger interval.
    """

    def read_inbox(table: str) -> DataFrame:
        return read_file_stream(spark, inbox, table)

    if view == "activity":
        _, writer = views.activity_view(read_inbox("summary_hours"), output)
    elif view == "weekly":
        _, writer = views.weekly_activity_view(read_inbox("summary_hours"), output)
    elif view == "latest":
        _, writer = views.latest_features_view(read_inbox("feature_history"), output)
    elif view == "places" and source:
        _, writer = views.place_count_view(
            read_inbox("map_points"), read_table(spark, source, "hex_cells"), output
        )
    elif view == "distances" and source:
        _, writer = views.distance_view(
            read_inbox("poi_coordinates"), placed_cells(spark, source), output
        )
    else:
        raise SystemExit(
            "the view must be activity, weekly or latest or, with a source, places or distances"
        )
    _run_stream(writer, every)


def follow_stage(
    spark: SparkSession,
    stage: str,
    output: str,
    table: str = "train",
    every: str | None = None,
) -> None:
    """Append each new CSV file in the staging folder for TABLE to OUTPUT exactly once."""
    *_, writer = appends.build_stage_load_job(
        Stage(spark, stage), table, CSV_FOLDER_TYPES[table], output
    )
    if not every:
        run_available_now(writer)
        return
    poll_interval = spark.sql(f"SELECT INTERVAL {text_literal(every)}").first()[0]
    streaming_query = writer.start()
    while not streaming_query.awaitTermination(poll_interval.total_seconds()):
        appends.register_new_files(Stage(spark, stage), table, f"{output}/notices")


def follow_scores(
    spark: SparkSession,
    inbox: str,
    registry: str,
    model: str,
    output: str,
    every: str | None = None,
) -> None:
    """Score new feature rows in INBOX with a model's champion version."""
    champion = ModelRegistry(spark, registry).load(model)
    _run_stream(
        appends.build_scoring_job(
            read_file_stream(spark, inbox, "feature_history"), champion, output
        )[-1],
        every,
    )


def query(
    spark: SparkSession,
    name: str,
    source: str,
    output: str | None = None,
    keep_in: str | None = None,
) -> None:
    """Run a built-in query and show its first rows, or write the full result to a new Parquet folder.

    Queries that also save artifacts (medians, runs or a model) write them to the KEEP_IN folder.
    """
    queries = get_builtin_queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name!r}; the command 'queries' lists them")
    if keep_in and "output_folder" not in inspect.signature(queries[name]).parameters:
        raise SystemExit(f"the query {name!r} keeps nothing beside its result")
    result = (
        queries[name](spark, source, keep_in)
        if keep_in
        else queries[name](spark, source)
    )
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _training_log(spark: SparkSession, registry: str) -> TrainingLog:
    return TrainingLog(spark, f"{registry}/training_log")


def _run_stream(writer: DataStreamWriter, every: str | None) -> None:
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        run_available_now(writer)


JOBS = (
    ingest,
    cell_grid,
    refresh,
    ingest_and_refresh,
    feature_store,
    feature_set,
    external_features,
    study,
    study_places,
    train,
    promote,
    score,
    blend_runs,
    follow,
    follow_stage,
    follow_scores,
    query,
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hexmeter",
        description="A source is a folder of Parquet tables or a catalog namespace.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        job=None
    )
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            required = param.default is param.empty
            help_text = (
                f"default: {param.default}" if param.default and not required else None
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=required,
                default=param.default,
                help=help_text,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    if job is None:
        for name, query_fn in get_builtin_queries().items():
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hexmeter").setLevel(logging.INFO)
    job(SparkSession.getActiveSession() or build_session(), **options)
