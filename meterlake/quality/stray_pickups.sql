-- Each file's out-of-month rows by the month in which they fall.
SELECT
    source_file,
    date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    date_diff('month', file_month, tpep_pickup_datetime)::INT AS months_off,
    count(*) AS row_count,
    count(*) FILTER (
        tpep_dropoff_datetime >= tpep_pickup_datetime
        AND VendorID IS NOT NULL AND total_amount IS NOT NULL
    ) AS otherwise_valid_count
FROM landing_rows
WHERE date_trunc('month', tpep_pickup_datetime) <> file_month
GROUP BY ALL
