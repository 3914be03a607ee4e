-- How long after the dropoff the first reports of each clock hour were received.
SELECT
    date_trunc('hour', tpep_dropoff_datetime) AS hour_start,
    count(*) AS message_count,
    count(*) FILTER (delay > 3600) AS late_count,
    count(*) FILTER (delay < 0) AS early_count,
    max(delay) AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(tpep_dropoff_datetime)) / 1e6 AS delay
    FROM feed_messages
)
WHERE revision = 1 AND tpep_dropoff_datetime IS NOT NULL
GROUP BY ALL
