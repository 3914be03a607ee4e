-- The rows of each table after a full refresh, and the trips that they stand for.
SELECT 'yellow_trips' AS table_name, count(*) AS row_count, count(*) AS trips_covered
FROM valid_trips
UNION ALL
SELECT 'monthly_average_total_amount', count(DISTINCT pickup_month), count(*) FROM valid_trips
UNION ALL
SELECT 'may_hourly_average_passengers', count(DISTINCT pickup_hour), count(*)
FROM valid_trips
WHERE pickup_month = DATE '2023-05-01'
