-- Volume, means and time span of each monthly file's valid trips.
SELECT
    source_file,
    count(*) AS trip_count,
    avg(total_amount) AS average_total_amount,
    avg(passenger_count) AS average_passenger_count,
    min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_dropoff_datetime) AS last_dropoff
FROM valid_trips
GROUP BY source_file
