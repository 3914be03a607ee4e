-- The trips whose number of copies differs between a month and its resent file.
SELECT
    VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
    count(*) FILTER (side = 'old') AS old_count,
    count(*) FILTER (side = 'new') AS new_count
FROM (
    SELECT *, 'old' AS side FROM valid_trips
    UNION ALL BY NAME
    SELECT *, 'new' AS side FROM valid_resent_trips
)
WHERE pickup_month IN (
    SELECT pickup_month FROM valid_trips INTERSECT SELECT pickup_month FROM valid_resent_trips
)
GROUP BY ALL
HAVING old_count <> new_count
