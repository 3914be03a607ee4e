-- The Silver rows of the text deliveries.
SELECT
    VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
    pickup_month, pickup_hour, source_file, TIMESTAMP '2023-07-01 12:00:00' AS ingested_at
FROM valid_resent_trips
