"""Nearest-neighbour search on the hexagonal lattice among cells with the same parent."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.limits import JOIN_MATCHES_PER_ROW, ROWS_PER_TASK
from hexmeter.operators.box_search import build_levels, longest_side, search
from hexmeter.operators.joins import lookup_join, salt_hot_keys
from hexmeter.session import checkpoint, checkpoint_and_measure, get_task_slots

_COLUMNS = ("hex_id", "parent", "grid_i", "grid_j")

# Use several buckets per task to balance the load.
_BUCKETS_PER_TASK = 8

# Spacing between parents on an extra axis; larger than the distance between any two lattice positions.
_PARENT_GAP = 2.0**35


def _to_cube_coordinates(cells: pd.DataFrame, parents: pd.Index) -> np.ndarray:
    """Map cells to (parent offset, i, j, i - j), where Chebyshev distance equals grid distance within a parent."""
    i = cells["grid_i"].to_numpy(float)
    j = cells["grid_j"].to_numpy(float)
    return np.array([parents.get_indexer(cells["parent"]) * _PARENT_GAP, i, j, i - j])


def _search_bucket(seekers: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    if seekers.empty or candidates.empty:
        return pd.DataFrame()
    # Keep two IDs per position: the smallest wins ties, and the second is needed when the smallest is the query cell.
    candidates = (
        candidates.sort_values("hex_id").groupby(["parent", "grid_i", "grid_j"]).head(2)
    )
    parents = pd.Index(candidates["parent"].unique())
    candidate_ids = pd.Index(candidates["hex_id"])
    query_coords = _to_cube_coordinates(seekers, parents)
    candidate_coords = _to_cube_coordinates(candidates, parents)
    self_idx = candidate_ids.get_indexer(seekers["hex_id"])
    nearest, _, _ = search(
        build_levels(candidate_coords),
        query_coords,
        longest_side,
        lambda dist: dist.clip(max=_PARENT_GAP / 2),
        self_idx,
    )
    steps = longest_side(query_coords, candidate_coords[:, nearest])
    matches = seekers[["hex_id", "parent"]].assign(
        grid_steps=steps.astype(int), nearest_hex_id=candidate_ids[nearest]
    )
    return matches[(nearest >= 0) & (steps < _PARENT_GAP)]


def _search_large_parents(
    seekers: DataFrame, candidates: DataFrame, cell_count: int
) -> DataFrame:
    """Hash parents into buckets, several per task slot, and run one indexed search per bucket.

    Buckets with too many query cells or candidates are salted on the oversized side.
    """
    rows_per_task = ROWS_PER_TASK.of(seekers)
    n_partitions = max(
        get_task_slots(seekers.sparkSession), cell_count // rows_per_task
    )
    n_buckets = _BUCKETS_PER_TASK * n_partitions
    # Candidate IDs must be unique within a bucket, so parents of different resolutions go to different buckets.
    bucket = F.concat(
        F.substring("parent", 1, 2), F.pmod(F.xxhash64("parent"), F.lit(n_buckets))
    ).alias("_bundle")
    seekers, candidates = (
        df.select(*[F.col(name).alias(name) for name in _COLUMNS], bucket)
        for df in (seekers, candidates)
    )
    candidates, seekers, keys = salt_hot_keys(
        candidates, seekers, ["_bundle"], rows_per_task
    )
    seekers, candidates, keys = salt_hot_keys(seekers, candidates, keys, rows_per_task)
    # An explicit partition count stops adaptive query execution from coalescing the buckets.
    seekers, candidates = (
        df.repartition(n_partitions, *keys).groupBy(*keys)
        for df in (seekers, candidates)
    )
    schema = "hex_id string, parent string, grid_steps int, nearest_hex_id string"
    matches = seekers.cogroup(candidates).applyInPandas(_search_bucket, schema)
    if keys == ["_bundle"]:
        return matches
    best_matches = matches.groupBy("hex_id", "parent").agg(
        F.expr("min((grid_steps, nearest_hex_id)) AS best")
    )
    return best_matches.select("hex_id", "parent", "best.*")


def _search_small_parents(seekers: DataFrame, candidates: DataFrame) -> DataFrame:
    candidates_by_parent = candidates.groupBy("parent").agg(
        F.expr("collect_list((hex_id AS id, grid_i, grid_j)) AS offered")
    )
    delta_i = "(bigint(grid_i) - other.grid_i)"
    delta_j = "(bigint(grid_j) - other.grid_j)"
    steps_expr = (
        f"int(greatest(abs({delta_i}), abs({delta_j}), abs({delta_i} - {delta_j})))"
    )
    other_cells_expr = "filter(offered, other -> other.id <> hex_id)"
    nearest_expr = f"array_min(transform({other_cells_expr}, other -> ({steps_expr} AS grid_steps, other.id AS nearest_hex_id)))"
    joined = lookup_join(seekers, candidates_by_parent, ["parent"], "inner")
    return joined.selectExpr(
        "hex_id", "parent", f"inline(array_compact(array({nearest_expr})))"
    )


def find_nearest_in_parent(seekers: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each query cell in ``seekers``, find the nearest other candidate with the same parent.

    Both inputs have ``hex_id``, ``parent``, ``grid_i`` and ``grid_j``, with one row per cell and parent. Returns
    ``hex_id``, ``parent``, ``grid_steps`` and ``nearest_hex_id``, omitting unmatched cells; ties go to the smallest
    ID. Parents with few candidates are searched by brute force in the JVM. Only large parents, if any, use an index.
    """
    seekers, candidates = seekers.select(*_COLUMNS), candidates.select(*_COLUMNS)
    large_parent_counts = (
        candidates.groupBy("parent")
        .count()
        .where(F.col("count") > JOIN_MATCHES_PER_ROW.of(candidates))
    )
    large_parents, metrics = checkpoint_and_measure(
        large_parent_counts, cells=F.sum("count")
    )
    if not metrics["cells"]:
        return _search_small_parents(seekers, candidates)
    inputs = [
        checkpoint(lookup_join(df, large_parents, ["parent"]))
        for df in (seekers, candidates)
    ]
    large_parent_matches = _search_large_parents(
        *[df.where("count IS NOT NULL") for df in inputs], metrics["cells"]
    )
    return _search_small_parents(*[df.where("count IS NULL") for df in inputs]).union(
        large_parent_matches
    )
