-- The sound trips from another month's file that Silver lacks, once each.
SELECT
    VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
    date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    hour(tpep_pickup_datetime)::INT AS pickup_hour,
    min(source_file) AS source_file
FROM landing_rows
WHERE tpep_pickup_datetime >= DATE '2023-01-01' AND tpep_pickup_datetime < DATE '2023-06-01'
  AND tpep_dropoff_datetime >= tpep_pickup_datetime
  AND VendorID IS NOT NULL
  AND total_amount IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING bool_and(date_trunc('month', tpep_pickup_datetime) <> file_month)
