-- The rows of the monthly presentation view.
SELECT
    strftime(pickup_month, '%Y-%m') AS pickup_month,
    round(avg(total_amount), 2) AS average_total_amount,
    count(*) AS trip_count,
    count(*) FILTER (total_amount < 0) AS negative_amount_count
FROM valid_trips
GROUP BY 1
