-- Monthly Gold, rounded, with the percentage of negative amounts.
SELECT
    strftime(pickup_month, '%Y-%m') AS pickup_month,
    round(avg(total_amount), 2) AS average_total_amount,
    count(*) AS trip_count,
    count(*) FILTER (total_amount < 0) AS negative_amount_count,
    round(1e4 * negative_amount_count / trip_count) / 100 AS negative_amount_pct
FROM valid_trips
GROUP BY 1
ORDER BY 1
