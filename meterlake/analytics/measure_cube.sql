-- All Gold measures by month, hour and vendor, with every subtotal.
SELECT
    coalesce(strftime(pickup_month, '%Y-%m'), 'all') AS month_label,
    coalesce(printf('%02d', pickup_hour), 'all') AS hour_label,
    coalesce(VendorID::VARCHAR, 'all') AS vendor_label,
    count(*) AS trip_count,
    count(*) FILTER (total_amount < 0) AS negative_amount_count,
    count(*) FILTER (passenger_count IS NULL) AS null_passenger_count,
    avg(total_amount) AS average_total_amount,
    avg(passenger_count) AS average_passenger_count
FROM valid_trips
GROUP BY CUBE (pickup_month, pickup_hour, VendorID)
HAVING count(*) > 0
