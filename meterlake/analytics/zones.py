"""Trip measures by zone and by route.

Zone names are joined after aggregation, so high-volume zones do not skew the join.
Spark broadcasts the lookup table automatically if its files are small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, row_number

from meterlake.functions.times import seconds_between
from meterlake.operators.gold import (
    average_total_amount,
    negative_amount_count,
    trip_count,
)
from meterlake.operators.pagerank import pagerank
from meterlake.schema import (
    DROPOFF,
    DROPOFF_ZONE,
    MONTH,
    PICKUP,
    PICKUP_ZONE,
    ROUTE_COLUMNS,
)
from meterlake.workspace import checkpoint_eagerly


def amount_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return monthly Gold measures by pickup zone, keeping null or unmatched zones unnamed."""
    measures = trip_count(), negative_amount_count(), average_total_amount()
    by_zone = checkpoint_eagerly(trips.groupBy(MONTH, PICKUP_ZONE).agg(*measures))
    by_month = by_zone.groupBy(MONTH).agg(F.sum("trip_count").alias("month_trips"))
    # Safe to broadcast: one row per calendar month, regardless of the number of trips and zones.
    return (
        by_zone.join(broadcast(by_month), MONTH)
        .join(zones.withColumnRenamed("LocationID", PICKUP_ZONE), PICKUP_ZONE, "left")
        .select(
            MONTH,
            PICKUP_ZONE,
            "borough",
            "zone_name",
            "trip_count",
            "negative_amount_count",
            "average_total_amount",
            (col("trip_count") / col("month_trips")).alias("month_share"),
        )
    )


def busiest_routes(
    trips: DataFrame, zones: DataFrame, per_month: int = 20
) -> DataFrame:
    """Return each month's top routes by trip count, with their average amount and duration.

    Ties are broken by ascending zone ID. Spark applies the rank limit within each task before
    shuffling the routes by month.
    """
    rank_window = Window.partitionBy(MONTH).orderBy(desc("trip_count"), *ROUTE_COLUMNS)
    average_minutes = avg(seconds_between(PICKUP, DROPOFF)) / 60
    routes = (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(MONTH, *ROUTE_COLUMNS)
        .agg(
            trip_count(),
            average_total_amount(),
            average_minutes.alias("average_minutes"),
        )
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= per_month)
    )
    for join_key, name_column in (
        (PICKUP_ZONE, "pickup_zone"),
        (DROPOFF_ZONE, "dropoff_zone"),
    ):
        zone_lookup = zones.select("LocationID", "zone_name").toDF(
            join_key, name_column
        )
        routes = routes.join(zone_lookup, join_key, "left")
    return routes.select(
        MONTH,
        "route_rank",
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "average_total_amount",
        "average_minutes",
    )


def rank_zones_by_flow(trips: DataFrame) -> DataFrame:
    """Score zones with PageRank over the pickup-to-dropoff graph, weighted by trip count."""
    edges = trips.dropna(subset=ROUTE_COLUMNS).groupBy(*ROUTE_COLUMNS).count()
    ranked = pagerank(edges.toDF("source", "target", "weight"))
    return ranked.toDF("LocationID", "departures", "arrivals", "flow_score")
