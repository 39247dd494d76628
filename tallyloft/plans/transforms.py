"""Full refresh with a custom transform between extract and load."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.quality.gates import QualityCheck
from tallyloft.warehouse.tables import Table


def refresh_with_transform(
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target: Table,
    checks: Sequence[QualityCheck] = (),
) -> None:
    """Overwrite ``target`` with ``transform(source)``.

    Existing rows are kept if the transform fails during either planning or execution.
    """
    target.publish(source.transform(transform), checks)


def trim_names(names: DataFrame) -> DataFrame:
    """Trim spaces from ``name`` and ``gender``, then drop rows with a null or empty name."""
    trimmed = names.withColumns(
        {column: F.trim(column) for column in ("name", "gender")}
    )
    return trimmed.filter(F.col("name") != "")
