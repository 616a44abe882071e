"""Nearest-neighbour search within a parent cell, and nearest-neighbour imputation of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.functions.hex_ids import (
    CELL_RESOLUTION,
    cell_parent,
    cell_resolution,
    is_well_formed,
)
from hexmeter.operators.joins import lookup_join
from hexmeter.operators.lattice import find_nearest_in_parent
from hexmeter.session import checkpoint

FALLBACK_RESOLUTIONS = (7, 6, 5, 4, 3)


def join_grid_coordinates(cells: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``grid_i`` and ``grid_j`` to distinct cells, dropping ids that are malformed or not in ``centres``."""
    return cells.filter(is_well_formed("hex_id")).join(
        centres.select("hex_id", "grid_i", "grid_j"), "hex_id"
    )


def nearest_neighbours(cells: DataFrame, resolution: int) -> DataFrame:
    """Return each cell's parent ``h_<resolution>`` and the nearest other cell in that parent, if any.

    ``cells`` is the output of :func:`join_grid_coordinates`.
    """
    cells = checkpoint(cells.withColumn("parent", cell_parent("hex_id", resolution)))
    neighbours = cells.join(
        find_nearest_in_parent(cells, cells).drop("parent"), "hex_id", "left"
    )
    return neighbours.selectExpr(
        "hex_id", f"parent AS h_{resolution}", "nearest_hex_id", "grid_steps"
    )


def fill_from_neighbours(
    cells: DataFrame,
    known: DataFrame,
    resolutions: Sequence[int] = FALLBACK_RESOLUTIONS,
) -> DataFrame:
    """Return each cell with its ``donor_hex_id``, ``found_at_resolution`` and the donor's ``known`` columns.

    ``cells`` is the output of :func:`join_grid_coordinates`, and ``known`` must be unique on ``hex_id``.
    A cell in ``known`` is its own donor. Other cells are imputed from the nearest known cell within the
    finest-resolution parent that contains one. Imputed cells are never used as donors.
    """
    value_columns = known.drop("hex_id").columns
    flagged = checkpoint(
        cells.join(known.withColumn("_known", F.lit(True)), "hex_id", "left")
    )
    donors = flagged.filter("_known")
    missing = flagged.filter("_known IS NULL").select("hex_id", "grid_i", "grid_j")
    parents = F.explode(
        F.array(*[cell_parent("hex_id", resolution) for resolution in resolutions])
    )
    donor_parents = donors.withColumn("parent", parents)

    # The second digit of an id is its resolution, so a cell's maximum parent id is its finest-resolution parent.
    matched = lookup_join(
        missing.withColumn("parent", parents),
        donor_parents.select("parent").distinct(),
        ["parent"],
        "inner",
    )
    recipients = checkpoint(
        matched.groupBy(*missing.columns).agg(F.max("parent").alias("parent"))
    )
    candidates = lookup_join(
        donor_parents, recipients.select("parent").distinct(), ["parent"], "inner"
    )
    nearest = find_nearest_in_parent(recipients, candidates).select(
        "hex_id",
        F.col("nearest_hex_id").alias("donor_hex_id"),
        cell_resolution("parent").alias("found_at_resolution"),
    )
    donor_values = donors.select(F.col("hex_id").alias("donor_hex_id"), *value_columns)
    imputed = lookup_join(
        checkpoint(missing.select("hex_id").join(nearest, "hex_id", "left")),
        donor_values,
        ["donor_hex_id"],
    )
    observed = donor_values.selectExpr(
        "donor_hex_id AS hex_id", f"{CELL_RESOLUTION} AS found_at_resolution", "*"
    )
    return imputed.unionByName(observed)
