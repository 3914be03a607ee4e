-- The trips that overlap each clock hour, their seconds in it and their weighted passengers.
SELECT
    hour_start,
    count(*) AS active_trips,
    sum(overlap) AS occupied_seconds,
    sum(passenger_count * overlap) FILTER (isfinite(passenger_count))
        / sum(overlap) FILTER (isfinite(passenger_count)) AS average_passengers_aboard
FROM (
    SELECT
        range AS hour_start,
        passenger_count,
        (epoch_us(least(tpep_dropoff_datetime, range + INTERVAL 1 HOUR))
            - epoch_us(greatest(tpep_pickup_datetime, range))) / 1e6 AS overlap
    FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 HOUR)
    JOIN valid_trips
        ON tpep_pickup_datetime < range + INTERVAL 1 HOUR AND tpep_dropoff_datetime > range
)
WHERE overlap > 0
GROUP BY ALL
