"""Parse meter messages, whose JSON payloads report, correct or withdraw a trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    when,
    xxhash64,
)

from meterlake.functions.casts import cast_if_matches
from meterlake.operators.projection import with_column_once
from meterlake.operators.silver import is_valid_trip
from meterlake.schema import DROPOFF, PICKUP, TRIP_SCHEMA, Schema, to_ddl

ENVELOPE_SCHEMA: Schema = {
    "message_id": "bigint",
    "trip_id": "bigint",
    "revision": "int",
    "cab_id": "bigint",
    "received_at": "timestamp_ntz",
}
FEED_SCHEMA: Schema = {**ENVELOPE_SCHEMA, "payload": "string"}

_TIMESTAMP_COLUMNS = (PICKUP, DROPOFF)
_TIME_PATTERN = r"\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"
_PAYLOAD_DDL = to_ddl(
    {**TRIP_SCHEMA, **dict.fromkeys(_TIMESTAMP_COLUMNS, "string"), "seal": "bigint"}
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_change() -> Column:
    """Check whether a parsed message changes its trip; malformed and rejected ones do not."""
    return col("status").isin("accepted", "withdrawal")


def _with_parsed_payload(feed: DataFrame) -> DataFrame:
    """Add the parsed payload as `report`, or null unless it is exactly one complete JSON object."""
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the
    # payload in an array with a sentinel (`seal`) and check that the sentinel is parsed second.
    sentinel = xxhash64("payload")
    wrapped = concat(
        lit("["), "payload", lit(',{"seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(wrapped, f"array<struct<{_PAYLOAD_DDL}>>", _STRICT_JSON_OPTIONS)
    report = when(get("parsed", 1)["seal"] == sentinel, get("parsed", 0))
    return with_column_once(feed, "parsed", parsed).withColumn("report", report)


def _extract_payload_field(name: str) -> Column:
    field = col(f"report.{name}")
    return (
        cast_if_matches(field, _TIME_PATTERN, "timestamp_ntz")
        if name in _TIMESTAMP_COLUMNS
        else field
    )


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each payload into the five trip columns and add the message's `status`.

    A missing or wrongly typed field becomes null without affecting the others. The status is
    `withdrawal` for a null payload, `malformed` for anything but one complete JSON object, and
    otherwise `accepted` or `rejected` by the Silver validation rules, excluding the month check.
    """
    status = (
        when(isnull("payload"), "withdrawal")
        .when(isnull("report"), "malformed")
        .when(is_valid_trip(), "accepted")
        .otherwise("rejected")
    )
    return (
        _with_parsed_payload(feed)
        .withColumns({name: _extract_payload_field(name) for name in TRIP_SCHEMA})
        .select(*FEED_SCHEMA, *TRIP_SCHEMA, status.alias("status"))
    )
