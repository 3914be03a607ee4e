-- Every row of Silver and of both Gold tables, under one schema.
SELECT
    table_name, VendorID, passenger_count, total_amount, tpep_pickup_datetime,
    tpep_dropoff_datetime, pickup_month, pickup_hour, source_file, ingested_at,
    average_total_amount, average_passenger_count, trip_count, negative_amount_count,
    null_passenger_count
FROM (
    SELECT * REPLACE ('yellow_trips' AS table_name), TIMESTAMP '2023-06-01 12:00:00' AS ingested_at
    FROM valid_trips
    UNION ALL BY NAME
    SELECT
        'monthly_average_total_amount' AS table_name, pickup_month,
        avg(total_amount) AS average_total_amount, count(*) AS trip_count,
        count(*) FILTER (total_amount < 0) AS negative_amount_count
    FROM valid_trips
    GROUP BY pickup_month
    UNION ALL BY NAME
    SELECT
        'may_hourly_average_passengers' AS table_name, pickup_hour,
        avg(passenger_count) AS average_passenger_count, count(*) AS trip_count,
        count(*) FILTER (passenger_count IS NULL) AS null_passenger_count
    FROM valid_trips
    WHERE pickup_month = DATE '2023-05-01'
    GROUP BY pickup_hour
)
