-- The mean passengers of each hour of day in May.
SELECT
    pickup_hour,
    avg(passenger_count) AS average_passenger_count,
    count(*) AS trip_count,
    count(*) FILTER (passenger_count IS NULL) AS null_passenger_count
FROM valid_trips
WHERE pickup_month = DATE '2023-05-01'
GROUP BY ALL
