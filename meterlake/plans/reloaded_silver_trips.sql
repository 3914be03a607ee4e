-- Silver after the resent months have replaced or joined the others.
SELECT
    VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
    pickup_month, pickup_hour, source_file, ingested_at
FROM (
    SELECT *, TIMESTAMP '2023-06-01 12:00:00' AS ingested_at
    FROM valid_trips
    WHERE pickup_month NOT IN (SELECT pickup_month FROM valid_resent_trips)
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2023-07-01 12:00:00' AS ingested_at FROM valid_resent_trips
)
