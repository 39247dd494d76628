"""The interface between sources and the loader."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class Batch(NamedTuple):
    """Rows to load, with validation results for their inputs.

    ``intake`` has one row per file or response, with a null ``problem`` if it was accepted. A
    source without ``intake`` fails the entire load on the first invalid input instead.
    """

    rows: DataFrame
    intake: DataFrame | None = None


Source = Callable[[StructType], Batch]
"""A callable that reads a batch using the target table's schema."""
