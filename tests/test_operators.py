from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hexmeter.functions.hex_ids import cell_parent, cell_resolution
from hexmeter.functions.numeric import clip, row_mean, row_variance
from hexmeter.functions.times import ALL_PARTS, calendar_parts, parse_instant
from hexmeter.limits import SMALL_INPUT_BYTES, is_small_input
from hexmeter.operators import joins
from hexmeter.operators.columns import drop_columns, lower_case_columns
from hexmeter.operators.ordered import as_of_join, with_running_totals
from hexmeter.operators.statistics import with_group_statistics
from hexmeter.session import CHECKPOINT_SETTING, checkpoint, get_shared_folder
from hexmeter.sources.tables import load_table
from tests.compare import assert_rows_equal, to_tuples

NAN = float("nan")


def test_salting_distributes_and_replicates_only_hot_keys(spark, table):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    salted, replicated, join_keys = joins.salt_hot_keys(
        df, table("key bigint", (0,), (1,)), ["key"], share_rows=100
    )
    assert salted.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 150
    assert Counter(row.key for row in replicated.collect()) == {0: 10, 1: 1}


@pytest.mark.parametrize("size", [2, 5])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_builtin_join(spark, tight, size, how):
    df = spark.range(3000).selectExpr("nullif(id % 7, 6) AS key", "id % 500 AS value")
    lookup_df = spark.range(size).selectExpr("nullif(id, 4) AS key", "-id AS found")
    assert_rows_equal(
        joins.lookup_join(df, lookup_df, ["key"], how),
        to_tuples(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("size", [2, 5])
def test_lookup_join_evaluates_left_side_once(spark, tight, size):
    calls = spark.sparkContext.accumulator(0)
    df = spark.range(600).select(
        F.udf(lambda x: calls.add(1) or x % 2, "long")("id").alias("key")
    )
    assert (
        len(
            joins.lookup_join(
                df, spark.range(size).selectExpr("id AS key", "id"), ["key"]
            ).collect()
        )
        == 600
    )
    assert calls.value == 600


@pytest.mark.parametrize(("items", "broadcast"), [(1, True), (100, False)])
def test_lookup_join_broadcast_depends_on_data_size(
    spark, tight, capsys, items, broadcast
):
    lookup_df = spark.range(2).selectExpr(
        "id", f"array_repeat(named_struct('name', 'x'), {items}) AS items"
    )
    joins.lookup_join(spark.range(10), lookup_df, ["id"]).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_many_to_many_join_matches_builtin_join(spark, tight):
    left, right = (
        spark.range(300).selectExpr("if(id % 3 = 0, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    assert_rows_equal(
        joins.many_to_many_join(left, right, ["key"]),
        to_tuples(left.join(right, "key")),
    )


def test_running_totals_accumulate_across_partitions(table, any_limits):
    rng = random.Random(1)
    amounts = {
        key: [rng.choice([None, 1, 5]) for _ in range(size)]
        for key, size in (("hot", 500), (None, 300), ("one", 1))
    }
    df = table(
        "key string, place int, amount int",
        *[(key, *row) for key, values in amounts.items() for row in enumerate(values)],
    )
    expected = []
    for key, values in amounts.items():
        totals = list(accumulate(amount or 0 for amount in values))
        expected += [
            (key, index, total, totals[-1]) for index, total in enumerate(totals)
        ]
    assert_rows_equal(
        with_running_totals(df, ["key"], ["place"], {"total": "amount"}).drop("amount"),
        expected,
    )


def test_as_of_join_matches_brute_force(table, any_limits):
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["cold", None]
    rows = [(row_id, rng.choice(keys), rng.randint(0, 300)) for row_id in range(400)]
    events = [
        (event_id, rng.choice(keys), rng.randint(10, 30), rng.choice([None, event_id]))
        for event_id in range(80)
    ]

    def get_value_as_of(key, time):
        return max(
            [
                (ts, value)
                for _, event_key, ts, value in events
                if key and event_key == key and ts <= time and value is not None
            ],
            default=[0, None],
        )[1]

    inputs = table("id int, key string, time int", *rows), table(
        "event int, key string, time int, value int", *events
    )
    assert_rows_equal(
        as_of_join(*inputs, ["key"], "time", "id", "event", "value"),
        [(*row, get_value_as_of(*row[1:])) for row in rows],
    )


def test_group_statistics_edge_cases(table):
    df = table(
        "k string, v double",
        ("one", 2.0),
        ("flat", 0.1),
        ("flat", 0.1),
        ("none", None),
        (None, 1.0),
    )
    actual = (
        with_group_statistics(df, ["k"], "v", ["std", "count"]).drop("v").distinct()
    )
    assert_rows_equal(
        actual,
        [("one", None, 1), ("flat", 0.0, 2), ("none", None, 0), (None, None, None)],
    )


def test_row_arithmetic_skips_missing_values(table):
    df = table(
        "a double, b double, c double",
        (-1.0, 3.0, None),
        (2.0, None, None),
        (None, None, None),
    )
    actual = df.select(
        clip("a"), row_mean(df.columns), row_variance(df.columns), clip(F.lit(NAN))
    )
    assert_rows_equal(
        actual, [(0.0, 1.0, 8.0, None), (1.0, 2.0, 0.0, None), (None, None, 0.0, None)]
    )


def test_timestamp_parsing_and_calendar_parts_use_utc(table):
    valid_inputs = [
        "2024-12-31",
        "2024-12-31 00:00:00",
        "2024-12-31T00:00:00Z",
        "2024-12-30T19:00:00-05:00",
    ]
    invalid_inputs = [
        None,
        "2023-02-29",
        "2024-12-31T24:00:00",
        " 2024-12-31",
        "2024-12-31\n",
        "2024-1-1",
        "2024-12-31T00:00",
        "now",
    ]
    parsed = table("text string", *zip(valid_inputs + invalid_inputs)).select(
        parse_instant("text").alias("at")
    )
    valid_row = (datetime(2024, 12, 31, tzinfo=UTC), 0, 1, 12, 0, 4, 31, 1, 0, 1)
    invalid_row = (None, None, None, None, 0, None, None, None, 0, 0)
    assert_rows_equal(
        parsed.withColumns(calendar_parts("at", ALL_PARTS)),
        [valid_row] * 4 + [invalid_row] * 8,
    )
    with pytest.raises(PySparkException, match="unreadable time: now"):
        table("text string", (None,), ("now",)).select(
            parse_instant("text", strict=True)
        ).collect()


def test_cell_parents(table):
    actual = table("id string", ("888f2a00c7fffff",), ("mangled",)).select(
        cell_resolution("id"), cell_parent("id", 6)
    )
    assert_rows_equal(actual, [(8, "868f2a00fffffff"), (None, None)])
    leaf_cell = 0x8F2A1072B59A4C1
    expected = [
        f"{leaf_cell & ~(15 << 52) | res << 52 | 8 ** (15 - res) - 1:x}"
        for res in range(16)
    ]
    assert_rows_equal(
        table("id string", (f"{leaf_cell:x}",)).select(
            [cell_parent("id", res) for res in range(16)]
        ),
        [expected],
    )


def test_column_names_are_case_insensitive(spark, small_source):
    with pytest.raises(ValueError, match="collide"):
        lower_case_columns(spark.range(1).selectExpr("id", "id AS ID"))
    with pytest.raises(ValueError, match="unknown columns"):
        drop_columns(spark.range(1), ["ID", "other"], strict=True)
    with pytest.raises(ValueError, match="unknown column"):
        load_table(spark, small_source, "poi_counts", {"floor_area": 1})
    with pytest.raises(LookupError, match="unknown table"):
        load_table(spark, small_source, "absent")
    assert load_table(spark, small_source, "poi_counts", {"BANK": None}).count() == 0


def test_is_small_input_uses_stored_bytes(spark, configure):
    configure({SMALL_INPUT_BYTES.setting: 100_000})
    exploded_df = spark.range(100).select(
        F.explode(F.sequence(F.lit(1), F.lit(1000))), F.rand(1)
    )
    assert is_small_input(checkpoint(exploded_df.limit(10)))
    assert not is_small_input(checkpoint(exploded_df))


def test_checkpoint_uses_configured_directory(spark):
    checkpoint_dir = get_shared_folder(spark)
    assert spark.conf.get(CHECKPOINT_SETTING, "") in checkpoint_dir
    checkpointed_df = checkpoint(spark.range(5))
    assert (
        checkpointed_df._jdf.logicalPlan()
        .rdd()
        .getCheckpointFile()
        .get()
        .startswith(checkpoint_dir)
    )


def test_cluster_requires_configured_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
