-- Each day's highest number of trips under way, and its first instant.
WITH changes AS (
    SELECT tpep_pickup_datetime AS instant, 1 AS change FROM valid_trips
    UNION ALL
    SELECT tpep_dropoff_datetime, -1 FROM valid_trips
    UNION ALL
    SELECT range, 0 FROM range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY)
)
SELECT instant::DATE AS service_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM (SELECT instant, sum(change) OVER (ORDER BY instant) AS under_way FROM changes)
WHERE instant < DATE '2023-06-01'
QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY under_way DESC, instant) = 1
