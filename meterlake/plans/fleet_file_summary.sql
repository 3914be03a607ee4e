-- Volume, means and time span of the valid trips in each file of both fleets.
SELECT
    source_file,
    count(*) AS trip_count,
    avg(total_amount) AS average_total_amount,
    avg(passenger_count) AS average_passenger_count,
    min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_dropoff_datetime) AS last_dropoff
FROM (
    SELECT source_file, total_amount, passenger_count, tpep_pickup_datetime, tpep_dropoff_datetime
    FROM valid_trips
    UNION ALL
    SELECT
        'green_tripdata_2023-05.parquet',
        total_amount, passenger_count, lpep_pickup_datetime, lpep_dropoff_datetime
    FROM green_trips
    WHERE date_trunc('month', lpep_pickup_datetime) = DATE '2023-05-01'
      AND lpep_dropoff_datetime >= lpep_pickup_datetime
      AND VendorID IS NOT NULL
      AND total_amount IS NOT NULL
)
GROUP BY ALL
