-- The number of trips of each month.
SELECT strftime(pickup_month, '%Y-%m') AS pickup_month, count(*) AS trip_count
FROM valid_trips
GROUP BY 1
ORDER BY 1
