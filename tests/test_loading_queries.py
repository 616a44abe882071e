"""Tests comparing staged-file queries with a pure Python reference implementation."""

from __future__ import annotations

import pyarrow as pa
import pytest

from hexmeter.queries import cell_features, loading, streams
from hexmeter.schemas import COUNT_COLUMNS, CSV_FOLDER_TYPES
from tests import plain_python as plain
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql


def test_schema_inference(spark, source):
    expected = []
    for path, content in plain.read_uploaded_files(source, *CSV_FOLDER_TYPES).items():
        header, records, _ = plain.read_csv(content)
        for index, name in enumerate(header):
            values = [record[index] for record in records]
            expected.append(
                (
                    path,
                    index + 1,
                    name or None,
                    plain.infer_column_type(values),
                    None in values,
                )
            )
    assert_rows_equal(loading.csv_schema_inference(spark, source), expected)


def test_file_validation(spark, source, any_limits):
    expected = []
    for path, content in plain.read_uploaded_files(source, *CSV_FOLDER_TYPES).items():
        header, records, rejected = plain.read_csv(content)
        names, types = [name.lower() for name in header], CSV_FOLDER_TYPES[
            path.split("/")[0]
        ]
        fields = [
            (text, types[name])
            for record in records
            for name, text in zip(names, record)
            if name in types and text
        ]
        cast_errors = sum(plain.cast_value(*field) is None for field in fields)
        expected.append(
            (
                path,
                sorted({*types} - {*names}),
                sorted({*names} - {*types, ""}),
                len(records),
                rejected,
                cast_errors,
            )
        )
    assert_rows_equal(loading.csv_file_validation(spark, source), expected)


@pytest.mark.parametrize(
    ("query", "folder"),
    [(loading.csv_copy_by_name, "summary_hours"), (streams.stream_stage_load, "train")],
)
def test_copy_by_name(spark, source, any_limits, query, folder):
    assert_rows_equal(
        query(spark, source),
        plain.expected_copy_rows(
            plain.read_uploaded_files(source, folder), CSV_FOLDER_TYPES[folder]
        ),
    )


def test_raw_table_ingestion(spark, source):
    expected = []
    for folder in CSV_FOLDER_TYPES:
        files = plain.read_uploaded_files(source, folder)
        records = [record for _, record in plain.read_named_records(files)]
        for name in {
            name.lower()
            for content in files.values()
            for name in plain.read_csv(content)[0]
            if name
        }:
            values = [record.get(name) for record in records]
            dtype = plain.infer_column_type(values)
            total = (
                sum(float(value) for value in values if value)
                if dtype in ("bigint", "double")
                else None
            )
            expected.append(
                (folder, name, dtype, len(values), values.count(None), total)
            )
    assert_rows_equal(loading.raw_table_ingestion(spark, source), expected)


def test_json_document_scan(spark, source):
    expected = []
    for path, content in plain.read_uploaded_files(
        source, "poi_coordinates", "map_points"
    ).items():
        status, documents = plain.read_json(content)
        expected += [] if status == "ok" else [(path, 0, status, None, None)]
        for index, document in enumerate(documents, 1):
            values = list(document.values()) if isinstance(document, dict) else []
            expected.append((path, index, status, len(values), values.count(None)))
    assert_rows_equal(loading.json_document_scan(spark, source), expected)


def test_poi_json_flatten(spark, source):
    assert_rows_equal(
        loading.poi_json_flatten(spark, source),
        plain.extract_pois(plain.read_uploaded_files(source, "poi_coordinates")),
    )


def test_geojson_point_load(spark, source):
    assert_rows_equal(
        loading.geojson_point_load(spark, source),
        plain.extract_geojson_points(plain.read_uploaded_files(source, "map_points")),
    )


def test_external_features_run(spark, source):
    staged = plain.extract_geojson_points(
        plain.read_uploaded_files(source, "map_points")
    )
    points = [
        {
            "point_id": point_id,
            "amenity": amenity,
            "shop": shop,
            "name": name,
            "geometry": {"coordinates": [lon, lat]},
        }
        for point_id, (_, _, amenity, shop, name, lat, lon) in enumerate(staged)
    ]
    expected = run_sql(
        streams.STREAM_POINT_COUNTS_SQL, source, map_points=pa.Table.from_pylist(points)
    )
    assert_tables_equal(loading.external_features_run(spark, source), expected)


def expected_feature_tables(source, **tables):
    _, *columns = zip(
        *plain.extract_pois(plain.read_uploaded_files(source, "poi_coordinates"))
    )
    tables["poi_coordinates"] = pa.table(columns, ["category", "poi_lat", "poi_lon"])
    feature_tables = []
    for dataset in ("train", "test"):
        spine = run_sql(f"FROM {dataset}_cells", source, **tables)
        sql = f"SELECT DISTINCT '{dataset}' AS dataset, * FROM ({cell_features.FEATURE_STORE_SETUP_SQL})"
        feature_tables.append(run_sql(sql, source, **tables | {"train_cells": spine}))
    return pa.concat_tables(feature_tables)


def test_feature_table_refresh(spark, source):
    actual = loading.feature_table_refresh(spark, source)
    assert actual.select("refreshed_at").distinct().count() == 1
    assert_tables_equal(actual.drop("refreshed_at"), expected_feature_tables(source))


def test_stage_to_feature_tables(spark, source):
    tables = {}
    for folder, types in CSV_FOLDER_TYPES.items():
        _, *columns = zip(
            *plain.expected_copy_rows(plain.read_uploaded_files(source, folder), types)
        )
        schema = pa.schema(
            {name: dtype.replace("bigint", "int64") for name, dtype in types.items()}
        )
        tables[f"{folder}_cells" if folder in ("train", "test") else folder] = pa.table(
            columns, schema=schema
        )
    sum_exprs = ", ".join(
        f"coalesce(sum({name}), 0)::bigint AS {name}" for name in COUNT_COLUMNS
    )
    tables["poi_counts"] = run_sql(
        f"SELECT hex_id, {sum_exprs} FROM poi_counts GROUP BY hex_id", source, **tables
    )
    actual = loading.stage_to_feature_tables(spark, source)
    assert_tables_equal(
        actual.drop("refreshed_at"), expected_feature_tables(source, **tables)
    )


@pytest.mark.parametrize(
    "query",
    [
        loading.csv_schema_inference,
        loading.csv_file_validation,
        loading.csv_copy_by_name,
        loading.json_document_scan,
        loading.external_features_run,
        loading.stage_to_feature_tables,
        streams.stream_stage_load,
    ],
)
def test_empty_stage_returns_no_rows(spark, empty_source, query):
    assert query(spark, empty_source).count() == 0
