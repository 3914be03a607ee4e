-- Every day's trips and revenue, with figures over that day and the six before it.
SELECT
    range::DATE AS pickup_date,
    count(*) FILTER (tpep_pickup_datetime >= range) AS trip_count,
    coalesce(sum(total_amount) FILTER (tpep_pickup_datetime >= range), 0) AS revenue,
    count(total_amount) / least(dayofyear(range), 7) AS trips_per_day_7d,
    avg(total_amount) AS average_amount_7d
FROM range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY)
LEFT JOIN (SELECT * FROM valid_trips WHERE isfinite(total_amount))
    ON tpep_pickup_datetime >= range - INTERVAL 6 DAYS
    AND tpep_pickup_datetime < range + INTERVAL 1 DAY
GROUP BY range
