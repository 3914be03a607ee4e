-- Each month's twenty busiest routes.
SELECT
    pickup_month,
    (row_number() OVER (
        PARTITION BY pickup_month ORDER BY count(*) DESC, PULocationID, DOLocationID
    ))::INT AS route_rank,
    PULocationID,
    DOLocationID,
    any_value(origin.zone_name) AS pickup_zone,
    any_value(destination.zone_name) AS dropoff_zone,
    count(*) AS trip_count,
    avg(total_amount) AS average_total_amount,
    avg(duration_seconds / 60) AS average_minutes
FROM valid_trips
LEFT JOIN taxi_zones AS origin ON origin.LocationID = PULocationID
LEFT JOIN taxi_zones AS destination ON destination.LocationID = DOLocationID
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY pickup_month, PULocationID, DOLocationID
QUALIFY route_rank <= 20
