-- The landing rows that pass the Silver rules.
SELECT
    *,
    date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    hour(tpep_pickup_datetime)::INT AS pickup_hour,
    (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS duration_seconds
FROM landing_rows
WHERE date_trunc('month', tpep_pickup_datetime) = file_month
  AND tpep_dropoff_datetime >= tpep_pickup_datetime
  AND VendorID IS NOT NULL
  AND total_amount IS NOT NULL
