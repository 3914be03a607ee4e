-- The rounded mean amount of each month.
SELECT
    strftime(pickup_month, '%Y-%m') AS pickup_month,
    round(avg(total_amount), 2) AS average_total_amount
FROM valid_trips
GROUP BY 1
ORDER BY 1
