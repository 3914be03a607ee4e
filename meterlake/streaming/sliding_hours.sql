-- Each vendor's trips in every hour that starts at a quarter of an hour.
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    VendorID,
    count(*) AS trip_count,
    count(*) FILTER (total_amount < 0) AS negative_amount_count,
    avg(total_amount) AS average_total_amount
FROM (
    SELECT
        time_bucket(INTERVAL 15 MINUTES, tpep_pickup_datetime)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        VendorID,
        total_amount
    FROM valid_trips
)
GROUP BY ALL
