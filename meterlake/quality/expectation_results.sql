-- For each monthly file, the rows that fail each standard expectation.
SELECT
    source_file,
    expectation,
    count(file_month) AS row_count,
    count(file_month) FILTER (
        CASE expectation
            WHEN 'pickup_in_month' THEN date_trunc('month', tpep_pickup_datetime) = file_month
            WHEN 'dropoff_not_before_pickup' THEN tpep_dropoff_datetime >= tpep_pickup_datetime
            WHEN 'vendor_and_amount_known' THEN VendorID IS NOT NULL AND total_amount IS NOT NULL
            WHEN 'passengers_known' THEN passenger_count IS NOT NULL
            WHEN 'amount_not_negative' THEN coalesce(total_amount, 0) >= 0
            WHEN 'amount_finite' THEN isfinite(coalesce(total_amount, 0))
        END IS NOT TRUE
    ) AS failed_count,
    failed_count / nullif(row_count, 0) AS failed_share,
    allowed::DOUBLE AS allowed_share,
    (failed_share <= allowed_share) IS TRUE AS passed
FROM (
    SELECT printf('yellow_tripdata_2023-%02d.parquet', unnest(range(1, 6))) AS source_file, *
    FROM (
        VALUES ('pickup_in_month', 0.05), ('dropoff_not_before_pickup', 0.05),
               ('vendor_and_amount_known', 0.05), ('passengers_known', 0.1),
               ('amount_not_negative', 0.05), ('amount_finite', 0)
    ) AS limits(expectation, allowed)
)
LEFT JOIN landing_rows USING (source_file)
GROUP BY source_file, expectation, allowed
