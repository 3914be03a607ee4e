-- Monthly Gold after May has been added to the four months before it.
SELECT
    pickup_month,
    avg(total_amount) AS average_total_amount,
    count(*) AS trip_count,
    count(*) FILTER (total_amount < 0) AS negative_amount_count,
    pickup_month = DATE '2023-05-01' AS reloaded
FROM valid_trips
GROUP BY pickup_month
