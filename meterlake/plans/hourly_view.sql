-- The rows of the hourly presentation view.
SELECT
    pickup_hour,
    round(100 * sum(passenger_count) / count(passenger_count)) / 100 AS average_passenger_count,
    count(*) AS trip_count,
    count(*) FILTER (passenger_count IS NULL) AS null_passenger_count
FROM valid_trips
WHERE pickup_month = DATE '2023-05-01'
GROUP BY 1
