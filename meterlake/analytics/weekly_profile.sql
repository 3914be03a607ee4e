-- Trips and passengers for each of the 168 hours of the week.
SELECT
    pickup_weekday,
    pickup_hour,
    count(VendorID) AS trip_count,
    count(VendorID) / any_value(day_count) AS trips_per_day,
    avg(passenger_count) AS average_passenger_count
FROM (
    SELECT *, unnest(range(24))::INT AS pickup_hour
    FROM (
        SELECT isodow(range)::INT AS pickup_weekday, count(*) AS day_count
        FROM range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY)
        GROUP BY ALL
    )
)
LEFT JOIN (SELECT *, isodow(tpep_pickup_datetime)::INT AS pickup_weekday FROM valid_trips)
    USING (pickup_weekday, pickup_hour)
GROUP BY ALL
