"""Validation rules that determine which landing rows become Silver trips.

Input rows contain the typed trip columns, their `source_file` and the file's expected month,
`file_month`. All operations are filters or projections, so there is no shuffle and the same
code works for batch and streaming input.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, hour, isnotnull, isnull, lit, when

from meterlake.schema import (
    AMOUNT,
    DROPOFF,
    FILE_MONTH,
    HOUR,
    INGESTED_AT,
    MONTH,
    PICKUP,
    QUARANTINE_SCHEMA,
    SILVER_SCHEMA,
    VENDOR,
)


def in_file_month() -> Column:
    """Check that the pickup falls within its source file's expected month."""
    pickup = col(PICKUP)
    return (pickup >= col(FILE_MONTH)) & (pickup < add_months(FILE_MONTH, 1))


def has_valid_time_order() -> Column:
    """Check that the dropoff is at or after the pickup. It may fall in a later month."""
    return col(DROPOFF) >= col(PICKUP)


def has_required_values() -> Column:
    """Check that vendor and amount are non-null. Null passengers and negative amounts pass."""
    return isnotnull(VENDOR) & isnotnull(AMOUNT)


def is_valid_trip() -> Column:
    """Check the validation rules that do not depend on the source file."""
    return has_valid_time_order() & has_required_values()


def is_valid() -> Column:
    """Check that a landing row passes all Silver validation rules."""
    return in_file_month() & is_valid_trip()


def violates_rule(rule: Column) -> Column:
    """Check whether `rule` fails, treating a null result as a violation."""
    return ~rule.eqNullSafe(True)


def valid_trips(landing: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, with `pickup_month` and `pickup_hour` added.

    A valid pickup falls within its file's month, so `file_month` is reused as `pickup_month`. It is
    constant per file, which lets Spark prune whole files when a downstream step filters by month.
    """
    valid_df = landing.filter(is_valid())
    return valid_df.withColumnRenamed(FILE_MONTH, MONTH).withColumn(HOUR, hour(PICKUP))


def rejected_rows(landing: DataFrame) -> DataFrame:
    """Return exactly the rows that `valid_trips` drops, each with the first rule it fails."""
    reason = (
        when(isnull(PICKUP), "null_pickup")
        .when(~in_file_month(), "outside_month")
        .when(isnull(DROPOFF), "null_dropoff")
        .when(~has_valid_time_order(), "dropoff_before_pickup")
        .when(isnull(VENDOR), "null_vendor")
        .otherwise("null_amount")
    )
    return (
        landing.filter(violates_rule(is_valid()))
        .withColumn("reject_reason", reason)
        .select(*QUARANTINE_SCHEMA)
    )


def as_silver(trips: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Add the batch's ingestion timestamp to valid trips and select the Silver columns in order.

    `ingested_at` defaults to now. A naive datetime is interpreted as UTC, not as local time.
    """
    batch_time = ingested_at or datetime.now(timezone.utc)
    if batch_time.tzinfo is None:
        batch_time = batch_time.replace(tzinfo=timezone.utc)
    return trips.withColumn(INGESTED_AT, lit(batch_time)).select(*SILVER_SCHEMA)
