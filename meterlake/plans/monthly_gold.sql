-- The mean amount of each month.
SELECT
    pickup_month,
    avg(total_amount) AS average_total_amount,
    count(*) AS trip_count,
    count(*) FILTER (total_amount < 0) AS negative_amount_count
FROM valid_trips
GROUP BY ALL
