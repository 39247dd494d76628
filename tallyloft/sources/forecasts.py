"""Validate and flatten nested JSON responses from the weather API using built-in functions.

A body looks like ``{"daily": [{"dt": 1704132000, "temp": {"day": 4.5, "min": -1, "max": 6.2}}]}``.
The first element of ``daily`` is the current day and is ignored; the rest are forecasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.dates import epoch_date
from tallyloft.operators.rows import ensure_min_partitions
from tallyloft.sources.downloads import successful_body

DAY_SCHEMA = "STRUCT<dt: BIGINT, temp: STRUCT<day: DOUBLE, min: DOUBLE, max: DOUBLE>>"
MAX_EPOCH_SECONDS = 9_999_999_999

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse and validate each raw response.

    Returns ``response_id``, ``location_id``, ``fetched_at``, ``verdict`` and ``days``.
    ``verdict`` is the first matching status: ``fetch_failed``, ``bad_json`` (not a single complete
    JSON object), ``no_daily``, ``bad_element`` (a forecast lacks a valid timestamp or temperature),
    ``empty`` (no forecasts) or ``ok``. ``days`` holds the forecasts, or null if validation failed.
    """
    metadata_columns = ["response_id", "location_id", "fetched_at"]
    typed, untyped = F.col("typed"), F.col("loose")
    # Nearly all bodies match the schema in one pass. The rest are parsed element by element, and
    # again without ``daily``, to distinguish type mismatches from malformed JSON.
    fallback_days = F.transform(
        _get_daily_forecasts(untyped),
        lambda day: F.from_json(day, DAY_SCHEMA, _STRICT_JSON),
    )
    is_object = (
        _is_valid_json(typed)
        | _is_valid_json(untyped)
        | F.exists(F.array(_parse_with_checksum()), _is_valid_json)
    )
    validation_status = (
        F.when(F.isnull("body"), "fetch_failed")
        .when(~is_object, "bad_json")
        .when(F.isnull("days"), "no_daily")
        .when(~F.forall("days", _is_complete), "bad_element")
        .when(F.size("days") == 0, "empty")
        .otherwise("ok")
    )
    return (
        ensure_min_partitions(responses_df)
        .select(
            *metadata_columns, _mask_escaped_quotes(successful_body()).alias("body")
        )
        .withColumn("typed", _parse_with_checksum(f"daily: ARRAY<{DAY_SCHEMA}>"))
        .withColumn(
            "loose",
            F.when(
                ~_is_valid_json(typed), _parse_with_checksum("daily: ARRAY<STRING>")
            ),
        )
        .withColumn(
            "daily",
            F.when(_is_valid_json(typed), _get_daily_forecasts(typed)).otherwise(
                fallback_days
            ),
        )
        .withColumn(
            "days", F.slice("daily", 2, F.greatest(F.size("daily") - 1, F.lit(0)))
        )
        .withColumn("verdict", validation_status)
        .select(
            *metadata_columns,
            "verdict",
            F.when(is_usable(), F.col("days")).alias("days"),
        )
    )


def is_usable() -> Column:
    """Return whether a parsed response can be loaded, even if it has no forecasts."""
    return F.col("verdict").isin("ok", "empty")


def deduplicate_responses(replies: DataFrame) -> DataFrame:
    """Deduplicate parsed responses by ``response_id``. Only the parsed values are shuffled."""
    return replies.dropDuplicates(["response_id"])


def newest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest valid response per location by ``fetched_at``, then ``response_id``."""
    candidate = F.when(
        F.isnotnull("days"), F.struct("fetched_at", "response_id", "days")
    )
    latest_df = replies.groupBy("location_id").agg(F.max(candidate).alias("newest"))
    return latest_df.select("location_id", "newest.*")


def get_response_errors(replies: DataFrame) -> DataFrame:
    """Return ``response_id``, ``location_id`` and ``problem`` (error code, or null if valid)."""
    error_code = F.when(~is_usable(), F.col("verdict"))
    return replies.select("response_id", "location_id", error_code.alias("problem"))


def explode_forecast_days(replies: DataFrame, zone: str = "UTC") -> DataFrame:
    """Explode valid parsed responses into one row per forecast, with dates in time zone ``zone``.

    ``days_ahead`` starts at 1, and ``created_date`` is the time the response was fetched.
    """
    # Exploding a bare column makes Spark infer a filter on it, which would reparse every body.
    days = F.coalesce("days", F.array())
    return replies.select(
        "response_id",
        "location_id",
        "fetched_at",
        F.posexplode(days).alias("index", "day"),
    ).select(
        "response_id",
        (F.col("index") + 1).alias("days_ahead"),
        "location_id",
        epoch_date(F.col("day.dt"), zone).alias("forecast_date"),
        F.col("day.temp.day").alias("day_temp"),
        F.col("day.temp.min").alias("min_temp"),
        F.col("day.temp.max").alias("max_temp"),
        F.col("fetched_at").alias("created_date"),
    )


def flatten_responses(responses_df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse and deduplicate raw responses, then apply :func:`explode_forecast_days`."""
    return explode_forecast_days(
        deduplicate_responses(parse_responses(responses_df)), zone
    )


def _mask_escaped_quotes(body: Column) -> Column:
    # Per-element parsing would mistake a string containing forecast JSON for a forecast object.
    # String values are never used, so their escaped quotes can safely be masked.
    return F.when(
        body.contains("\\"), F.regexp_replace(body, r'\\["\\]', "_")
    ).otherwise(body)


def _parse_with_checksum(*fields: str) -> Column:
    """Parse the body as the first of two objects in an array; the second holds its checksum.

    Spark stops after one JSON value and ignores trailing content. The checksum is parsed as the
    second element only if the body is exactly one value.
    """
    wrapped_json = F.concat(
        F.lit('{"objects":['),
        "body",
        F.lit(',{"seal":"'),
        _body_checksum(),
        F.lit('"}]}'),
    )
    element_ddl = ", ".join([*fields, "seal: STRING"])
    return F.from_json(
        wrapped_json,
        f"objects ARRAY<STRUCT<{element_ddl}>>, damage STRING",
        _STRICT_JSON,
    )


def _body_checksum() -> Column:
    return F.xxhash64("body").cast("string")


def _get_daily_forecasts(parsed: Column) -> Column:
    return F.get(parsed["objects"], 0)["daily"]


def _is_valid_json(parsed: Column) -> Column:
    return (
        parsed["damage"].isNull()
        & F.get(parsed["objects"], 0).isNotNull()
        & F.get(parsed["objects"], 1)["seal"].eqNullSafe(_body_checksum())
    )


def _is_complete(day: Column) -> Column:
    is_complete = day["dt"].isNotNull() & day["dt"].between(0, MAX_EPOCH_SECONDS)
    for name in ("day", "min", "max"):
        is_complete &= day["temp"][name].isNotNull()
    return is_complete
