"""Trip concurrency and fleet occupancy over time.

A trip is active over the half-open interval [pickup, dropoff). Neither report joins trips to a
time spine, so a trip that lasts for years costs no more than one that lasts a minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
    zeroifnull,
)

from meterlake.functions.numbers import is_finite, integer_divide
from meterlake.functions.times import (
    MICROSECOND,
    hour_start,
    micros_between,
    start_of_day,
)
from meterlake.periods import DEFAULT_PERIOD, Period
from meterlake.schema import DROPOFF, PASSENGERS, PICKUP
from meterlake.workspace import materialize

MINUTES_PER_DAY = 1440
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def _clip_to_period(trips: DataFrame, period: Period) -> DataFrame:
    """Add `begins` and `ends` clipped to `period`, dropping trips whose interval is then empty."""
    bounds = {
        "begins": greatest(PICKUP, start_of_day(period.start)),
        "ends": least(DROPOFF, start_of_day(period.end)),
    }
    return trips.withColumns(bounds).filter(col("begins") < col("ends"))


def _build_trip_events(trips: DataFrame, period: Period) -> DataFrame:
    """Build sweep-line events with a `change` of 1 per trip start, -1 per end and 0 per midnight.
    `minute` and `instant` (in microseconds) are offsets from the start of `period`."""
    start, end = (
        micros_between(start_of_day(period.start), name) for name in ("begins", "ends")
    )
    period_micros = len(period.days) * MINUTES_PER_DAY * MICROS_PER_MINUTE
    midnights = trips.sparkSession.range(
        0, period_micros, MINUTES_PER_DAY * MICROS_PER_MINUTE, 1
    )
    return (
        _clip_to_period(trips, period)
        .select(stack(lit(2), start, lit(1), end, lit(-1)).alias("instant", "change"))
        .filter(col("instant") < period_micros)
        .union(midnights.select("id", lit(0)))
        .withColumn("minute", integer_divide("instant", MICROS_PER_MINUTE))
    )


def _find_peak_candidate_minutes(events: DataFrame) -> DataFrame:
    """Return the minutes that may contain a daily peak, with their opening concurrency in `before`.

    A minute's opening concurrency plus its trip starts is an upper bound on its peak. The highest
    closing concurrency of any minute in a day is a lower bound on that day's peak.
    """
    minute_counts = materialize(
        events.groupBy("minute")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
        .withColumn("day", integer_divide("minute", MINUTES_PER_DAY))
    )
    prior_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carryover = minute_counts.groupBy("day").agg(
        F.sum(F.sum("change")).over(prior_days).alias("carried")
    )
    day_window = Window.partitionBy("day")
    return (
        minute_counts.join(broadcast(carryover), "day")
        .withColumn(
            "after",
            zeroifnull("carried") + F.sum("change").over(day_window.orderBy("minute")),
        )
        .withColumns(
            {
                "before": col("after") - col("change"),
                "bar": F.max("after").over(day_window),
            }
        )
        .filter(col("before") + col("starts") >= col("bar"))
        .select("day", "minute", "before")
    )


def daily_peaks(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return the peak trip concurrency for each day of `period` and when it was first reached.

    The first scan shuffles only per-minute counts, which prune all but a few minutes of each day.
    The second sweeps the events in those minutes. Broadcasts have at most one row per minute.
    """
    events = _build_trip_events(trips, period)
    running_change = F.sum(F.sum("change")).over(
        Window.partitionBy("minute").orderBy("instant")
    )
    return (
        events.join(broadcast(_find_peak_candidate_minutes(events)), "minute")
        .groupBy("day", "minute", "before", "instant")
        .agg((col("before") + running_change).alias("under_way"))
        .groupBy("day")
        .agg(F.max(struct("under_way", -col("instant"), "instant")).alias("peak"))
        .select(
            date_add(lit(period.start), col("day").cast("int")).alias("service_date"),
            col("peak.under_way").alias("peak_trips"),
            (start_of_day(period.start) + lit(MICROSECOND) * col("peak.instant")).alias(
                "peak_at"
            ),
        )
    )


def _hourly_load_contribution(overlap_micros: Column) -> Column:
    """Aggregate the load that trips add to an hour, given each trip's overlap with that hour."""
    seconds = overlap_micros / 1e6
    return struct(
        F.sum(seconds).alias("seconds"),
        F.sum(when(isnotnull("aboard"), seconds)).alias("counted_seconds"),
        F.sum(seconds * col("aboard")).alias("passenger_seconds"),
    )


def hourly_occupancy(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return active trips, occupied seconds and average passengers per clock hour of `period`.

    Trips are pre-aggregated by first and last hour, and only the aggregates are exploded into
    hourly rows. The passenger average is time-weighted over trips with a finite passenger count.
    """
    start, end = col("begins"), col("ends")
    first_hour = col("first_hour")
    last_hour = col("last_hour")
    hour = col("hour")
    spans = (
        _clip_to_period(trips, period)
        .select(
            micros_between(start_of_day(period.start), start).alias("begins"),
            micros_between(start_of_day(period.start), end).alias("ends"),
            when(is_finite(PASSENGERS), col(PASSENGERS)).alias("aboard"),
        )
        .withColumn("first_hour", integer_divide(start, MICROS_PER_HOUR))
        .withColumn("last_hour", integer_divide(end - 1, MICROS_PER_HOUR))
        .groupBy(first_hour, last_hour)
        .agg(
            count("*").alias("trips"),
            _hourly_load_contribution(
                least(end, (first_hour + 1) * MICROS_PER_HOUR) - start
            ).alias("in_first"),
            _hourly_load_contribution(lit(MICROS_PER_HOUR)).alias("in_between"),
            _hourly_load_contribution(end - last_hour * MICROS_PER_HOUR).alias(
                "in_last"
            ),
        )
    )
    load = (
        when(hour == first_hour, col("in_first"))
        .when(hour == last_hour, col("in_last"))
        .otherwise(col("in_between"))
    )
    average_passengers = F.sum("load.passenger_seconds") / F.sum("load.counted_seconds")
    return (
        spans.withColumn("hour", explode(sequence(first_hour, last_hour)))
        .withColumn("load", load)
        .groupBy(hour)
        .agg(
            hour_start(hour + period.hours.start).alias("hour_start"),
            F.sum("trips").alias("active_trips"),
            F.sum("load.seconds").alias("occupied_seconds"),
            average_passengers.alias("average_passengers_aboard"),
        )
        .drop("hour")
    )
