"""Tests for stored tables and the feature store, including partial write failures."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hexmeter.features.cells import CellSources
from hexmeter.features.store import FeatureStore
from hexmeter.plans.feature_store_setup import set_up_feature_store
from hexmeter.sources.stored import KeyedTable, StoredTable, SumTable
from hexmeter.sources.tables import load_table, read_table
from tests.compare import assert_rows_equal

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def failing_rows(spark):
    return spark.range(100).selectExpr("if(id < 99, id, raise_error('stopped')) AS id")


def test_failed_append_leaves_table_unchanged(spark, tmp_path, failing_rows):
    stored_table = StoredTable(spark, str(tmp_path), "id bigint")
    assert stored_table.read().count() == 0
    stored_table.append(spark.range(2), "first")
    with pytest.raises(SPARK_ERRORS):
        stored_table.append(failing_rows, "2026/01-a")
    assert_rows_equal(stored_table.read(), [(0,), (1,)])
    for _ in range(2):
        stored_table.append(spark.range(2, 3), "2026/01-a")
    assert_rows_equal(stored_table.read(), [(0,), (1,), (2,)])
    assert len(stored_table.retired_folders()) == 1


def test_appends_are_idempotent_across_tiered_compaction(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), compact_after=2)
    stored_table.replace(spark.range(100, 101, 1, 1))
    for batch_id in (0, 1, 2, 0, 3, 4, 1):
        stored_table.append(
            spark.range(batch_id, batch_id + 1, 1, 1), f"batch_{batch_id}"
        )
    assert_rows_equal(stored_table.read(), zip([100, 0, 1, 2, 3, 4]))
    assert len(stored_table.read().inputFiles()) == 3


def test_upserts_keep_latest_record_across_compactions(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], ["time"], compact_after=2)
    batches = [
        [("a", 5, "first"), (None, 1, "old")],
        [("a", 4, "late"), (None, 2, None)],
        [("b", 1, "x")],
        [("b", 1, "tie")],
    ]
    for batch_id in (0, 1, 2, 3, 2):
        keyed_table.upsert(
            table("key string, time int, value string", *batches[batch_id]),
            f"batch {batch_id}",
        )
    assert_rows_equal(
        keyed_table.read(), [("a", 5, "first"), (None, 2, None), ("b", 1, "tie")]
    )
    assert len(keyed_table.retired_folders()) == 3


def test_sum_table_counts_each_batch_once_across_compactions(spark, table, tmp_path):
    sum_table = SumTable(spark, str(tmp_path), ["key"], compact_after=2)
    for n in (1, 2, 4, 1, 8, 4):
        sum_table.upsert(
            table("key string, amount bigint", ("all", n), (f"odd {n % 2}", 1)),
            f"batch {n}",
        )
    assert_rows_equal(sum_table.read(), [("all", 15), ("odd 0", 3), ("odd 1", 1)])


def test_namespace_replace_preserves_table_on_write_failure(
    spark, namespace, failing_rows
):
    tables = namespace()
    tables.replace("numbers", spark.range(2))
    with pytest.raises(SPARK_ERRORS):
        tables.replace("numbers", failing_rows)
    tables.replace("numbers", tables.read("numbers").selectExpr("id + 1 AS Next"))
    assert_rows_equal(load_table(spark, tables.name, "numbers", {"NEXT": 2}), [(2,)])


def test_namespace_replace_rejects_managed_table(spark, namespace):
    tables = namespace()
    spark.range(3).write.saveAsTable(f"{tables.name}.theirs")
    with pytest.raises(ValueError, match="not an external table"):
        tables.replace("theirs", spark.range(1))
    assert tables.read("theirs").count() == 3


@pytest.fixture
def store(spark, tmp_path):
    feature_store = FeatureStore(spark, str(tmp_path / "store"))
    feature_store.register_entity("thing", ["id"])
    return feature_store


def test_feature_view_versions_are_immutable(spark, store):
    store.register_view("sizes", "v1", "thing", spark.range(3))
    store.register_view("SIZES", "V1", "thing", spark.range(9))
    store.register_view("sizes", "v2", "thing", spark.range(5))
    assert [
        store.read_view("sizes", *args).count() for args in (["v1"], ["v2"], ["v2", 4])
    ] == [3, 5, 4]
    for unknown_view in (("sizes", "v3"), ("other", "v1")):
        with pytest.raises(LookupError):
            store.read_view(*unknown_view)


def test_feature_store_rejects_duplicate_keys_and_schema_conflicts(spark, store):
    with pytest.raises(ValueError, match="repeats the key"):
        store.register_view(
            "twice", "v1", "thing", spark.range(2).union(spark.range(1))
        )
    with pytest.raises(ValueError, match="other keys"):
        store.register_entity("thing", ["name"])
    for name in ("size", "SIZE"):
        store.register_view(
            f"view_{name.islower()}",
            "v1",
            "thing",
            spark.range(2).selectExpr("id", f"id AS {name}"),
        )
    with pytest.raises(ValueError, match="clash"):
        store.generate_dataset(
            "all", "v1", spark.range(2), [("view_True", "v1"), ("view_False", "v1")], []
        )
    assert store.catalog().filter("kind <> 'entity'").count() == 2


def test_feature_store_setup_is_idempotent(spark, small_source, tmp_path):
    sources = CellSources.read(spark, small_source)
    pois = read_table(spark, small_source, "poi_coordinates")
    for _ in range(2):
        store = FeatureStore(spark, str(tmp_path))
        assert (
            set_up_feature_store(store, sources, pois).count() == sources.train.count()
        )
    assert_rows_equal(
        store.catalog().selectExpr(
            "kind", "version", "keys", "label_columns", "description <> ''"
        ),
        [
            ("entity", None, ["hex_id"], None, None),
            ("dataset", "v1", None, ["cost_of_living"], None),
        ]
        + [("view", "v1", ["hex_id"], None, True)] * 3,
    )
