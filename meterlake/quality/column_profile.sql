-- Nulls, distinct values and range of the required columns in each monthly table.
WITH expected AS (
    SELECT
        printf('trips_2023_%02d', range) AS table_name,
        unnest(['VendorID', 'passenger_count', 'total_amount', 'tpep_pickup_datetime',
                'tpep_dropoff_datetime']) AS column_name
    FROM range(1, 6)
),
cells AS (
    SELECT
        table_name,
        column_name,
        file_month,
        CASE column_name WHEN 'VendorID' THEN VendorID END AS whole,
        CASE column_name
            WHEN 'VendorID' THEN VendorID
            WHEN 'passenger_count' THEN passenger_count
            WHEN 'total_amount' THEN total_amount
        END AS figure,
        CASE column_name
            WHEN 'tpep_pickup_datetime' THEN tpep_pickup_datetime
            WHEN 'tpep_dropoff_datetime' THEN tpep_dropoff_datetime
        END AS moment
    FROM expected LEFT JOIN landing_rows USING (table_name)
)
SELECT
    table_name,
    column_name,
    count(file_month) AS row_count,
    row_count - count(figure) - count(moment) AS null_count,
    greatest(count(DISTINCT whole), count(DISTINCT figure), count(DISTINCT moment))
        AS distinct_count,
    min(figure) AS min_number,
    max(figure) AS max_number,
    min(moment) AS min_time,
    max(moment) AS max_time
FROM cells
GROUP BY table_name, column_name
