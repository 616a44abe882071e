from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hexmeter.queries import places
from tests.compare import assert_rows_equal, run_sql, to_tuples

PENTAGON_BASE_CELLS = (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)


def generate_all_cell_ids(resolution):
    """Yield every H3 cell ID at the given resolution, using the published bit layout."""
    for base_cell, *digits in product(range(122), *[range(7)] * resolution):
        if base_cell not in PENTAGON_BASE_CELLS or next(filter(None, digits), 0) != 1:
            octal = "".join(map(str, digits)).ljust(15, "7")
            yield (f"{1 << 59 | resolution << 52 | base_cell << 45 | int(octal, 8):x}",)


def test_public_grid_place_counts(spark, source):
    hex_ids = (
        places.point_to_hex_index(spark, source)
        .toArrow()
        .to_pandas()
        .set_index("point_id")
        .hex_id
    )
    flags_pdf = (
        run_sql(places.POINT_CATEGORY_FLAGS_SQL, source)
        .to_pandas()
        .set_index("point_id")
    )
    assert_rows_equal(
        places.public_grid_place_counts(spark, source),
        flags_pdf.groupby(hex_ids).sum().itertuples(),
    )
