-- Both Gold tables in one list.
SELECT
    'monthly_average_total_amount' AS gold_table,
    strftime(pickup_month, '%Y-%m') AS bucket,
    avg(total_amount) AS average_value,
    count(*) AS trip_count,
    count(*) FILTER (total_amount < 0) AS flagged_count
FROM valid_trips
GROUP BY pickup_month
UNION ALL
SELECT
    'may_hourly_average_passengers',
    printf('%02d', pickup_hour),
    avg(passenger_count),
    count(*),
    count(*) FILTER (passenger_count IS NULL)
FROM valid_trips
WHERE pickup_month = DATE '2023-05-01'
GROUP BY pickup_hour
