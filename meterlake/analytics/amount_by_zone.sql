-- Monthly Gold by pickup zone.
SELECT
    pickup_month,
    PULocationID,
    borough,
    zone_name,
    count(*) AS trip_count,
    count(*) FILTER (total_amount < 0) AS negative_amount_count,
    avg(total_amount) AS average_total_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS month_share
FROM valid_trips LEFT JOIN taxi_zones ON LocationID = PULocationID
GROUP BY pickup_month, PULocationID, borough, zone_name
