"""Presentation views over the Gold catalog tables, and the dashboard queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from meterlake.schema import (
    HOUR,
    HOURLY_GOLD_SCHEMA,
    HOURLY_GOLD_NAME,
    MONTH,
    MONTHLY_GOLD_SCHEMA,
    MONTHLY_GOLD_NAME,
    SILVER_NAME,
    Schema,
)
from meterlake.sinks.catalog import CatalogTable, qualified_name
from meterlake.sinks.writing import require_published


@dataclass(frozen=True)
class GoldView:
    """A view over a Gold table that formats or rounds the columns in `shown_as`.

    The view is not materialized, so it reflects every refresh of the table.
    """

    name: str
    table: str
    columns: Schema
    shown_as: Mapping[str, str]

    def create(self, spark: SparkSession, catalog: str | None = None) -> None:
        """Create or replace the view in the `gold` schema."""
        view, table = (
            qualified_name(catalog, "gold", name) for name in (self.name, self.table)
        )
        require_published(spark, CatalogTable(table))
        select_list = ", ".join(
            f"{self.shown_as.get(name, name)} AS {name}" for name in self.columns
        )
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM {table}")

    def read(self, spark: SparkSession, catalog: str | None = None) -> DataFrame:
        """Read the view as a DataFrame."""
        return spark.table(qualified_name(catalog, "gold", self.name))


MONTHLY_VIEW = GoldView(
    "vw_monthly_amount",
    MONTHLY_GOLD_NAME,
    MONTHLY_GOLD_SCHEMA,
    {
        MONTH: f"date_format({MONTH}, 'yyyy-MM')",
        "average_total_amount": "round(average_total_amount, 2)",
    },
)
HOURLY_VIEW = GoldView(
    "vw_may_hourly_passengers",
    HOURLY_GOLD_NAME,
    HOURLY_GOLD_SCHEMA,
    {"average_passenger_count": "round(average_passenger_count, 2)"},
)


def create_views(spark: SparkSession, catalog: str | None = None) -> None:
    """Create or replace both presentation views."""
    for view in (MONTHLY_VIEW, HOURLY_VIEW):
        view.create(spark, catalog)


def total_trips(spark: SparkSession, catalog: str | None = None) -> DataFrame:
    """Return the Silver trip count as a single row."""
    silver_df = spark.table(qualified_name(catalog, "silver", SILVER_NAME))
    return silver_df.select(count("*").alias("total_trips"))


def trips_by_month(spark: SparkSession, catalog: str | None = None) -> DataFrame:
    """Return the trip count per month, ordered by month."""
    return MONTHLY_VIEW.read(spark, catalog).select(MONTH, "trip_count").orderBy(MONTH)


def amount_by_month(spark: SparkSession, catalog: str | None = None) -> DataFrame:
    """Return the average total amount per month, ordered by month."""
    return (
        MONTHLY_VIEW.read(spark, catalog)
        .select(MONTH, "average_total_amount")
        .orderBy(MONTH)
    )


def passengers_by_hour(spark: SparkSession, catalog: str | None = None) -> DataFrame:
    """Return the average passenger count per hour of day, ordered by hour."""
    return (
        HOURLY_VIEW.read(spark, catalog)
        .select(HOUR, "average_passenger_count")
        .orderBy(HOUR)
    )


PANELS = (total_trips, trips_by_month, amount_by_month, passengers_by_hour)
