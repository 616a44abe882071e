"""Cell source tables, centre lookups and source coverage statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.functions.hex_ids import is_well_formed
from hexmeter.operators.columns import drop_null_keys, replace_nan_with_null
from hexmeter.schemas import CELL_KEY, LABEL, quoted
from hexmeter.sources.tables import read_tables

DATASETS = ("train", "test")


@dataclass(frozen=True)
class CellSources:
    """Source tables keyed by ``hex_id``: labelled cells, cells to score, centres, activity reports and POI counts.

    ``hex_id`` is unique in ``centres`` and ``counts``; the other tables may have any number of rows per cell.
    """

    train: DataFrame
    test: DataFrame
    centres: DataFrame
    activity: DataFrame
    counts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> CellSources:
        return cls(
            *read_tables(
                spark,
                source,
                "train_cells",
                "test_cells",
                "hex_cells",
                "summary_hours",
                "poi_counts",
            )
        )

    def rows(self) -> DataFrame:
        """Union the train and test rows as ``dataset``, ``hex_id`` and the label, replacing NaN with null."""
        train, test = (
            table.selectExpr(
                f"'{dataset}' AS dataset", "hex_id", f"nanvl({LABEL}, NULL) AS {LABEL}"
            )
            for dataset, table in zip(DATASETS, (self.train, self.test))
        )
        return train.union(test)

    def cells(self) -> DataFrame:
        return distinct_cells(self.train, self.test)


def distinct_cells(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null ``hex_id`` values across the tables."""
    return (
        reduce(DataFrame.union, (table.select("hex_id") for table in tables))
        .filter("hex_id IS NOT NULL")
        .distinct()
    )


def filter_labelled(
    df: DataFrame, label: str = LABEL, keys: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Keep rows with non-null keys and a label that is neither null nor NaN."""
    return drop_null_keys(df, [*keys, label]).filter(~F.isnan(quoted(label)))


def with_centres(cells: DataFrame, centres: DataFrame, how: str = "left") -> DataFrame:
    """Add ``lat`` and ``lon`` to distinct cells. An ``inner`` join drops cells without a centre."""
    return cells.join(
        replace_nan_with_null(centres.select("hex_id", "lat", "lon")), "hex_id", how
    )


def source_coverage(sources: CellSources) -> DataFrame:
    """Count each dataset's rows, its null, duplicate and malformed ids, and its cells missing from each source.

    All five tables are unioned and aggregated by id in a single shuffle instead of being joined.
    """
    feature_sources = {
        "centre": sources.centres,
        "activity": sources.activity,
        "counts": sources.counts,
    }
    unioned = sources.rows()
    for name, table in feature_sources.items():
        unioned = unioned.union(table.selectExpr(f"'{name}'", "hex_id", "NULL"))
    counts_by_id = unioned.groupBy("hex_id").agg(
        *[
            F.expr(f"count_if(dataset = '{name}') AS {name}")
            for name in (*DATASETS, *feature_sources)
        ],
        *[
            F.expr(
                f"count_if(dataset = '{name}' AND {LABEL} IS NOT NULL) AS {name}_labels"
            )
            for name in DATASETS
        ],
    )

    def build_summary_expr(dataset: str) -> str:
        predicates = {
            "cells": "true",
            "repeated_cells": f"{dataset} > 1",
            "malformed_cells": "NOT well_formed",
            **{f"without_{name}": f"{name} = 0" for name in feature_sources},
            "in_both": "train > 0 AND test > 0",
        }
        columns = [
            f"'{dataset}' AS dataset",
            f"coalesce(sum({dataset}), 0) AS row_count",
            f"coalesce(sum({dataset}) FILTER (WHERE hex_id IS NULL), 0) AS null_id_rows",
            f"coalesce(sum({dataset}_labels), 0) AS labelled_rows",
            *[
                f"count(hex_id) FILTER (WHERE {dataset} > 0 AND {predicate}) AS {name}"
                for name, predicate in predicates.items()
            ],
        ]
        return f"struct({', '.join(columns)})"

    summaries = F.expr(
        f"array({', '.join(map(build_summary_expr, DATASETS))}) AS summaries"
    )
    return (
        counts_by_id.withColumn("well_formed", is_well_formed("hex_id"))
        .agg(summaries)
        .select(F.inline("summaries"))
    )
