-- Each month's trips and mean amount with and without repeats.
SELECT
    pickup_month,
    count(*) AS trip_count,
    count(*) FILTER (nth = 1) AS distinct_count,
    count(*) FILTER (nth = 2) AS repeated_count,
    max(nth) AS most_copies,
    avg(total_amount) AS average_before,
    avg(total_amount) FILTER (nth = 1) AS average_after
FROM (
    SELECT *, row_number() OVER (PARTITION BY
        VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
    ) AS nth
    FROM valid_trips
)
GROUP BY ALL
