"""Task-local nearest-neighbour search: index a bounded set of sites and query it with a batch of positions.

Positions are compared as unit vectors, so the antimeridian and the poles need no special handling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hexmeter.functions.geo import EARTH_RADIUS_KM, EQUATORIAL_RADIUS_KM, FLATTENING
from hexmeter.operators.box_search import (
    Coordinates,
    Levels,
    build_levels,
    search,
    squared_length,
)

# Maps each group ID to its sorted, deduplicated sites and their bounding boxes.
SiteIndex = dict[int, tuple[pa.Table, Levels]]


def _half_angle(squared_chord: np.ndarray) -> np.ndarray:
    return np.arcsin(np.minimum(np.sqrt(squared_chord) / 2, 1))


def _ellipsoid_distance_km(start: Coordinates, end: Coordinates) -> np.ndarray:
    """Compute :func:`hexmeter.functions.geo.geodesic_km` from unit vectors built with reduced latitudes."""
    haversine = np.clip(squared_length(start, end) / 4, 1e-300, 1 - 1e-15)
    angle = 2 * np.arcsin(np.sqrt(haversine))
    sin_angle = 2 * np.sqrt(haversine * (1 - haversine))
    sum_term = np.minimum((start[2] + end[2]) ** 2 / (4 * (1 - haversine)), 1)
    diff_term = (start[2] - end[2]) ** 2 / (4 * haversine)
    return EQUATORIAL_RADIUS_KM * (
        angle
        - FLATTENING
        / 2
        * ((angle - sin_angle) * sum_term + (angle + sin_angle) * diff_term)
    )


def split_by_group(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for group in table["_group"].unique().to_pylist():
        yield group, table.filter(pc.equal(table["_group"], group)).drop_columns(
            "_group"
        )


@dataclass(frozen=True)
class SearchStrategy:
    """Search settings. Distances are measured on a sphere, or on the WGS-84 ellipsoid if ``ellipsoid`` is set.

    ``slack`` allows approximate search: a result may be up to ``1 + slack`` times as far as the nearest site.
    """

    ellipsoid: bool = False
    slack: float = 0.0

    def vectors(self, lat: pa.Array, lon: pa.Array) -> np.ndarray:
        phi = np.radians(np.asarray(lat, float))
        lam = np.radians(np.asarray(lon, float))
        if self.ellipsoid:
            phi = np.arctan((1 - FLATTENING) * np.tan(phi))
        return np.array(
            [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]
        )

    def norm(self, start: Coordinates, end: Coordinates) -> np.ndarray:
        """Return a cheap comparison value that increases monotonically with distance."""
        return (
            _ellipsoid_distance_km(start, end)
            if self.ellipsoid
            else squared_length(start, end)
        )

    def _km(self, norm: np.ndarray) -> np.ndarray:
        return (
            norm.round(12)
            if self.ellipsoid
            else 2 * EARTH_RADIUS_KM * _half_angle(norm)
        )

    def _reach(self, best_norm: np.ndarray) -> np.ndarray:
        if self.ellipsoid or not self.slack:
            return best_norm / (1 + self.slack)
        return (2 * np.sin(_half_angle(best_norm) / (1 + self.slack))) ** 2

    def index(self, sites: pa.Table) -> SiteIndex:
        """Build a per-group index of sites with ``_group``, ``lat``, ``lon`` and any other columns."""
        distinct_sites = sites.group_by(
            sites.column_names, use_threads=False
        ).aggregate([])
        sorted_sites = distinct_sites.sort_by(
            [(name, "ascending") for name in sites.column_names]
        )
        return {
            group: (
                group_sites,
                build_levels(self.vectors(group_sites["lat"], group_sites["lon"])),
            )
            for group, group_sites in split_by_group(sorted_sites)
        }

    def nearest(
        self, index: SiteIndex, lat: pa.Array, lon: pa.Array, query_mask: np.ndarray
    ) -> pa.ListArray:
        """Return ``distance_km`` and the nearest site's columns for each position and group.

        Entries are null where ``query_mask`` is false.
        """
        points = self.vectors(lat, lon)
        matches = []
        match_indices = np.full(query_mask.shape, -1)
        for group, (sites, levels) in index.items():
            query_points = points.compress(query_mask[:, group], axis=1)
            nearest_sites = sites.take(
                search(levels, query_points, self.norm, self._reach)[0]
            )
            distances_km = self._km(
                self.norm(
                    query_points,
                    self.vectors(nearest_sites["lat"], nearest_sites["lon"]),
                )
            )
            match_indices[query_mask[:, group], group] = np.arange(
                len(distances_km)
            ) + sum(map(len, matches))
            columns = [
                pa.array(distances_km),
                *(column.combine_chunks() for column in nearest_sites.columns),
            ]
            matches.append(
                pa.StructArray.from_arrays(
                    columns, ["distance_km", *nearest_sites.column_names]
                )
            )
        return to_list_array(
            pa.concat_arrays(matches).take(
                pa.array(match_indices.ravel(), mask=match_indices.ravel() < 0)
            ),
            *query_mask.shape,
        )


def to_list_array(values: pa.Array, num_rows: int, width: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, values
    )


EXACT_SEARCH = SearchStrategy()
