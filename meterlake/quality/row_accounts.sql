-- Each file's rows: those that each rule drops, and those that are published.
SELECT
    source_file,
    count(file_month) AS landing_rows,
    count(file_month) FILTER (NOT in_month) AS dropped_month,
    count(*) FILTER (in_month AND NOT in_order) AS dropped_order,
    count(*) FILTER (in_month AND in_order AND NOT has_values) AS dropped_values,
    count(*) FILTER (in_month AND in_order AND has_values) AS silver_rows,
    silver_rows AS gold_trips
FROM (SELECT printf('yellow_tripdata_2023-%02d.parquet', range) AS source_file FROM range(1, 6))
LEFT JOIN (
    SELECT
        source_file,
        file_month,
        (date_trunc('month', tpep_pickup_datetime) = file_month) IS TRUE AS in_month,
        (tpep_dropoff_datetime >= tpep_pickup_datetime) IS TRUE AS in_order,
        VendorID IS NOT NULL AND total_amount IS NOT NULL AS has_values
    FROM landing_rows
) USING (source_file)
GROUP BY source_file
