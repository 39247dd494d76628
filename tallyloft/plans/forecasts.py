"""Load weather API responses into the forecast table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyloft.sources import forecasts
from tallyloft.sources.batch import Batch
from tallyloft.sources.datasets import COLUMNS
from tallyloft.storage import materialized
from tallyloft.warehouse.loader import LoadReport, Mode, bulk_load
from tallyloft.warehouse.tables import Table

FORECAST_COLUMNS = COLUMNS["weather_forecast"]
FORECAST_KEY = ("location_id", "forecast_date")
FORECAST_ORDER = ("created_date",)


def refresh_forecasts(
    responses: DataFrame, target: Table, time_zone: str = "UTC"
) -> LoadReport:
    """Overwrite ``target`` with the forecasts from each location's latest valid response.

    Invalid responses are reported. If none is valid, the job raises and existing rows are kept.
    """
    return _load(responses, target, time_zone, "replace", forecasts.newest_replies)


def upsert_forecasts(
    responses: DataFrame, target: Table, time_zone: str = "UTC"
) -> LoadReport:
    """Upsert valid responses into ``target``, keeping past dates and the latest forecast per key.

    Recency is based on fetch time rather than load time, so reruns are idempotent. A missing table
    is created partitioned by date, so later runs rewrite only the affected partitions.
    """
    target.create_if_missing(FORECAST_COLUMNS, partitioned_by="forecast_date")
    return _load(responses, target, time_zone, "upsert", lambda df: df)


def read_forecasts(table: Table) -> DataFrame:
    """Read the forecast table in declared column order, since Spark puts partition columns last."""
    return table.read().select(StructType.fromDDL(FORECAST_COLUMNS).names)


def _load(
    responses: DataFrame,
    target: Table,
    time_zone: str,
    mode: Mode,
    select_responses: Callable[[DataFrame], DataFrame],
) -> LoadReport:
    target.create_if_missing(FORECAST_COLUMNS)
    parsed = forecasts.deduplicate_responses(forecasts.parse_responses(responses))
    # Both the report and the load read the responses; materialize to avoid parsing the JSON twice.
    with materialized(parsed, "replies") as df:
        batch = Batch(
            forecasts.explode_forecast_days(select_responses(df), time_zone),
            forecasts.get_response_errors(df),
        )
        return bulk_load(
            lambda schema: batch,
            target,
            mode,
            primary_key=FORECAST_KEY,
            order_key=FORECAST_ORDER,
            needs_input=True,
        )
