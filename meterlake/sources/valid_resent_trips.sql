-- The rows of the text deliveries that pass the Silver rules once they are typed.
SELECT
    * REPLACE (if(isinf(passenger_count), NULL, passenger_count) AS passenger_count),
    date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    hour(tpep_pickup_datetime)::INT AS pickup_hour
FROM (
    SELECT
        try_cast(regexp_extract(VendorID, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS VendorID,
        try_cast(regexp_extract(passenger_count, a_number, 1) AS DOUBLE) AS passenger_count,
        try_cast(regexp_extract(total_amount, a_number, 1) AS DOUBLE) AS total_amount,
        try_cast(regexp_extract(tpep_pickup_datetime, a_time, 1) AS TIMESTAMP)
            AS tpep_pickup_datetime,
        try_cast(regexp_extract(tpep_dropoff_datetime, a_time, 1) AS TIMESTAMP)
            AS tpep_dropoff_datetime,
        source_file
    FROM (
        SELECT
            *,
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *$' AS a_number,
            '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d) *$' AS a_time
        FROM resent_trips
    )
)
WHERE source_file = strftime(tpep_pickup_datetime, 'yellow_tripdata_%Y-%m.parquet')
  AND tpep_dropoff_datetime >= tpep_pickup_datetime
  AND VendorID IS NOT NULL
  AND NOT isinf(total_amount)
