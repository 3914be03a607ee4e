-- The rounded mean passengers of each hour of day in May.
SELECT
    pickup_hour,
    round(100 * sum(passenger_count) / count(passenger_count)) / 100 AS average_passenger_count
FROM valid_trips
WHERE pickup_month = DATE '2023-05-01'
GROUP BY 1
ORDER BY 1
