-- Each month's trips and mean amount beside those of the calendar month before.
WITH monthly AS (
    SELECT pickup_month, count(*) AS trip_count, avg(total_amount) AS average_total_amount
    FROM valid_trips
    WHERE isfinite(total_amount)
    GROUP BY ALL
)
SELECT
    m.*,
    m.trip_count / day(last_day(m.pickup_month)) AS trips_per_day,
    100 * (m.trip_count - p.trip_count) / p.trip_count AS trip_change_pct,
    100 * (m.average_total_amount - p.average_total_amount) / nullif(p.average_total_amount, 0)
        AS amount_change_pct,
    (SELECT sum(trip_count) FROM monthly WHERE pickup_month <= m.pickup_month)::BIGINT
        AS cumulative_trips,
    (SELECT 1 + count(*) FROM monthly WHERE trip_count > m.trip_count)::INT AS volume_rank
FROM monthly AS m
LEFT JOIN monthly AS p ON p.pickup_month + INTERVAL 1 MONTH = m.pickup_month
