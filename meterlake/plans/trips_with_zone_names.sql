-- Each valid trip with the names of both its zones.
SELECT
    VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
    PULocationID, DOLocationID, pickup.zone_name AS pickup_zone, dropoff.zone_name AS dropoff_zone
FROM valid_trips
LEFT JOIN taxi_zones pickup ON pickup.LocationID = PULocationID
LEFT JOIN taxi_zones dropoff ON dropoff.LocationID = DOLocationID
