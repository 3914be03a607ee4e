-- The Kolmogorov-Smirnov distance between each month's amounts and the month before's.
WITH compared AS (
    SELECT pickup_month, total_amount, true AS is_own FROM valid_trips
    UNION ALL
    SELECT (pickup_month + INTERVAL 1 MONTH)::DATE, total_amount, false FROM valid_trips
),
counted AS (
    SELECT
        pickup_month,
        total_amount,
        count(*) FILTER (is_own) AS own,
        count(*) FILTER (NOT is_own) AS previous
    FROM compared
    WHERE isfinite(total_amount)
    GROUP BY ALL
),
shares AS (
    SELECT
        pickup_month,
        (sum(own) OVER whole)::BIGINT AS trip_count,
        (sum(previous) OVER whole)::BIGINT AS previous_trip_count,
        sum(own) OVER up_to / trip_count AS own_share,
        sum(previous) OVER up_to / previous_trip_count AS previous_share
    FROM counted
    WINDOW whole AS (PARTITION BY pickup_month), up_to AS (whole ORDER BY total_amount)
)
SELECT
    pickup_month, trip_count, previous_trip_count,
    max(abs(own_share - previous_share)) AS ks_distance
FROM shares
WHERE trip_count > 0 AND previous_trip_count > 0
GROUP BY ALL
