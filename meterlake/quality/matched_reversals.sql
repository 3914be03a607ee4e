-- Negative amounts beside the charges with the same vendor, times and size.
SELECT
    VendorID,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    abs(total_amount) AS reversed_amount,
    count(*) FILTER (total_amount < 0) AS reversal_count,
    count(*) FILTER (total_amount > 0) AS charge_count,
    greatest(reversal_count - charge_count, 0) AS unmatched_count
FROM valid_trips
WHERE isfinite(total_amount)
GROUP BY 1, 2, 3, 4
HAVING reversal_count > 0
