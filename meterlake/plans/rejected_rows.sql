-- The landing rows that fail a Silver rule, each with the first that it fails.
SELECT
    VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
    source_file,
    CASE
        WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
        WHEN date_trunc('month', tpep_pickup_datetime) <> file_month THEN 'outside_month'
        WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff'
        WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
        WHEN VendorID IS NULL THEN 'null_vendor'
        WHEN total_amount IS NULL THEN 'null_amount'
    END AS reject_reason
FROM landing_rows
WHERE reject_reason IS NOT NULL
