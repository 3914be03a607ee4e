-- Hourly Gold, rounded, with the percentage of missing passenger counts.
SELECT
    printf('%02d', pickup_hour) AS pickup_hour,
    round(100 * sum(passenger_count) / count(passenger_count)) / 100 AS average_passenger_count,
    count(*) AS trip_count,
    count(*) FILTER (passenger_count IS NULL) AS null_passenger_count,
    round(1e4 * null_passenger_count / trip_count) / 100 AS null_passenger_pct
FROM valid_trips
WHERE pickup_month = DATE '2023-05-01'
GROUP BY 1
ORDER BY 1
