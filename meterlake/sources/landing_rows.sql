-- Every row of the monthly tables under one schema, with the table and file it is from.
SELECT
    VendorID::BIGINT AS VendorID,
    make_timestamp(pickup_micros) AS tpep_pickup_datetime,
    make_timestamp(dropoff_micros) AS tpep_dropoff_datetime,
    passenger_count::DOUBLE AS passenger_count,
    trip_distance,
    RatecodeID::DOUBLE AS RatecodeID,
    store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge, airport_fee,
    strftime(file_month, 'yellow_tripdata_%Y-%m.parquet') AS source_file,
    strftime(file_month, 'trips_%Y_%m') AS table_name,
    file_month
FROM (
    SELECT *, DATE '2023-01-01' AS file_month, epoch_us(tpep_pickup_datetime) AS pickup_micros,
           epoch_us(tpep_dropoff_datetime) AS dropoff_micros
    FROM trips_2023_01
    UNION ALL BY NAME
    SELECT *, DATE '2023-02-01' AS file_month, epoch_us(tpep_pickup_datetime) AS pickup_micros,
           epoch_us(tpep_dropoff_datetime) AS dropoff_micros
    FROM trips_2023_02
    UNION ALL BY NAME
    SELECT *, DATE '2023-03-01' AS file_month, epoch_us(tpep_pickup_datetime) AS pickup_micros,
           epoch_us(tpep_dropoff_datetime) AS dropoff_micros
    FROM trips_2023_03
    UNION ALL BY NAME
    SELECT *, DATE '2023-04-01' AS file_month, epoch_us(tpep_pickup_datetime) AS pickup_micros,
           epoch_us(tpep_dropoff_datetime) AS dropoff_micros
    FROM trips_2023_04
    UNION ALL BY NAME
    SELECT *, DATE '2023-05-01' AS file_month, epoch_us(tpep_pickup_datetime) AS pickup_micros,
           epoch_us(tpep_dropoff_datetime) AS dropoff_micros
    FROM trips_2023_05
)
