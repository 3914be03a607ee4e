-- Totals that differ from the sum of their charges, by month and vendor.
SELECT
    pickup_month,
    VendorID,
    count(*) AS trip_count,
    count(*) FILTER (difference > 0.005) AS mismatch_count,
    coalesce(sum(difference) FILTER (difference > 0.005), 0) AS mismatch_amount
FROM (
    SELECT
        *,
        [coalesce(c, 0) FOR c IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, congestion_surcharge, airport_fee]] AS charges,
        abs(total_amount - list_sum(charges)) AS difference
    FROM valid_trips
)
WHERE isfinite(total_amount) AND list_bool_and([isfinite(c) FOR c IN charges])
GROUP BY ALL
