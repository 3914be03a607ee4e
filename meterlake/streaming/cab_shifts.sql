-- Each cab's runs of first reports whose pickups are at most two hours apart.
WITH reports AS (
    SELECT
        cab_id,
        tpep_pickup_datetime AS pickup,
        tpep_dropoff_datetime AS dropoff,
        lag(pickup) OVER (PARTITION BY cab_id ORDER BY pickup) AS previous
    FROM feed_messages
    WHERE revision = 1 AND cab_id IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT
    cab_id,
    min(pickup) AS shift_start,
    max(dropoff) AS shift_end,
    count(*) AS report_count,
    sum(date_diff('second', pickup, dropoff))::BIGINT AS occupied_seconds
FROM (
    SELECT
        *,
        count(*) FILTER (pickup > previous + INTERVAL 2 HOURS)
            OVER (PARTITION BY cab_id ORDER BY pickup) AS shift
    FROM reports
)
GROUP BY cab_id, shift
