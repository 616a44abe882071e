from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.samples import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA


@pytest.fixture
def documents(table: Callable[..., DataFrame]) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory for document DataFrames that include ``CONFLICTING_COLUMNS``, each set to its own name."""
    return lambda rows: table(DOCUMENT_SCHEMA, *rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )
