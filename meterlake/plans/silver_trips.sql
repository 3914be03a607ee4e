-- Silver after a full refresh.
SELECT
    VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
    pickup_month, pickup_hour, source_file, TIMESTAMP '2023-06-01 12:00:00' AS ingested_at
FROM valid_trips
