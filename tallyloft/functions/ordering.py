"""Sort expressions that put nulls last, unlike Spark's default ascending order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort keys for ``orderBy``, windows and range partitioning."""
    return [F.asc_nulls_last(name) for name in names]


def nulls_last_struct(*names: str) -> Column:
    """Build a struct of the named columns that sorts in :func:`nulls_last` order.

    Its ``min`` and ``max`` select a group's first and last row. Unlike a window, they use partial
    aggregation before the shuffle, so a skewed group's rows are never all sent to one task.
    """
    fields = []
    for name in names:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)
