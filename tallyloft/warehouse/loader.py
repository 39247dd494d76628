"""The bulk loader: one entry point for appending, replacing and upserting a batch."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.errors import LoadError
from tallyloft.operators.conform import select_fields
from tallyloft.sources.batch import Source
from tallyloft.warehouse.access import (
    analyst_view,
    create_analyst_view,
    visible_columns,
)
from tallyloft.warehouse.tables import Table

log = logging.getLogger(__name__)

Mode = Literal["append", "replace", "upsert"]


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. Inputs are files or API responses, counted if the source validates each.

    ``leftovers`` lists staged files from earlier runs that the load skipped.
    """

    table_rows: int
    inputs: int = 0
    refused_inputs: int = 0
    leftovers: tuple[str, ...] = ()


def bulk_load(
    source: Source,
    target: Table,
    mode: Mode,
    *,
    primary_key: Sequence[str] = (),
    order_key: Sequence[str] = (),
    columns: Sequence[str] = (),
    personal_data: Sequence[str] = (),
    for_analysts: bool = True,
    needs_input: bool = False,
) -> LoadReport:
    """Atomically load ``source`` into the existing ``target`` and expose it to analysts.

    Fields map by position to ``columns``, or to all target columns by default; omitted columns
    take their default values. The keys apply only to upserts: the other modes keep duplicates even
    if keys are given. Use :func:`get_rejected_inputs` to list rejected inputs. A replace raises if
    all of its inputs are rejected, so that a broken feed cannot empty the table. With
    ``needs_input``, a replace with no inputs also raises.

    With ``for_analysts``, the analyst view excludes the ``personal_data`` columns. If none are
    given, an existing view is left unchanged, so a load never exposes previously hidden columns.
    """
    if mode not in get_args(Mode):
        raise ValueError(f"the mode must be one of {get_args(Mode)}, not {mode!r}")
    target_schema = target.columns()
    if mode == "upsert":
        target.upsert_keys(primary_key, order_key)
    if personal_data:
        visible_columns(target, personal_data)

    batch = source(select_fields(target_schema, columns) if columns else target_schema)
    input_count, rejected_count = (
        (0, 0) if batch.intake is None else _record_intake(target, batch.intake)
    )
    if mode == "append":
        target.append(batch.rows)
    elif mode == "upsert":
        target.upsert(batch.rows, primary_key, order_key)
    elif rejected_count == input_count and (input_count or needs_input):
        raise LoadError(
            f"{target} was not replaced: none of {input_count} inputs was accepted"
        )
    else:
        target.replace(batch.rows)
    if for_analysts and (personal_data or not analyst_view(target).exists()):
        create_analyst_view(target, personal_data)

    report = LoadReport(target.read().count(), input_count, rejected_count)
    log.info("%s holds %d rows after the %s", target, report.table_rows, mode)
    return report


def get_rejected_inputs(target: Table) -> DataFrame:
    """Return the files or responses rejected by the latest load of ``target``, with the reasons."""
    return _intake_table(target).read().filter(F.col("problem").isNotNull())


def _intake_table(target: Table) -> Table:
    return target.companion("intake")


def _record_intake(target: Table, intake_df: DataFrame) -> tuple[int, int]:
    intake_table = _intake_table(target)
    intake_table.publish(intake_df)
    input_count, rejected_count = (
        intake_table.read().agg(F.count("*"), F.count("problem")).first()
    )
    if rejected_count:
        log.warning(
            "%s: refused %d of %d inputs; see %s",
            target,
            rejected_count,
            input_count,
            intake_table,
        )
    return input_count, rejected_count
