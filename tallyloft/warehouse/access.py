"""Analyst-facing views over warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from tallyloft.errors import LoadError
from tallyloft.functions.text import quote_name
from tallyloft.operators.conform import select_fields
from tallyloft.warehouse.tables import Table


def analyst_view(table: Table) -> Table:
    """Return a reference to the view that :func:`create_analyst_view` creates for ``table``."""
    return table.companion("for_analysts")


def visible_columns(table: Table, personal_data: Sequence[str] = ()) -> list[str]:
    """Return the table's column names in order, excluding ``personal_data`` (case-insensitive).

    Raises if a listed column does not exist, so that a typo cannot expose a PII column.
    """
    schema = table.columns()
    pii_cols = select_fields(schema, personal_data).fieldNames()
    visible_cols = [name for name in schema.fieldNames() if name not in pii_cols]
    if not visible_cols:
        raise LoadError(f"every column of {table} is personal data")
    return visible_cols


def create_analyst_view(table: Table, personal_data: Sequence[str] = ()) -> Table:
    """Create or update a view of ``table`` that excludes its PII columns, and return it.

    The view reflects subsequent loads. Grant analysts access to the view rather than the table;
    the catalog is responsible for enforcing that grant.
    """
    view = analyst_view(table)
    select_list = ", ".join(map(quote_name, visible_columns(table, personal_data)))
    command = "ALTER" if view.exists() else "CREATE"
    table.spark.sql(
        f"{command} VIEW {view.sql_name} AS SELECT {select_list} FROM {table.sql_name}"
    )
    return view
