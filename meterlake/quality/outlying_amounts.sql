-- Trips billed more than three interquartile ranges outside their month's quartiles.
WITH billed AS (SELECT * FROM valid_trips WHERE isfinite(total_amount)),
quartiles AS (
    SELECT
        pickup_month,
        amounts[(len(amounts) + 3) // 4] AS q1,
        amounts[(3 * len(amounts) + 3) // 4] AS q3
    FROM (SELECT pickup_month, list_sort(list(total_amount)) AS amounts FROM billed GROUP BY ALL)
)
SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, pickup_month,
    q1 - 3 * (q3 - q1) AS lower_fence,
    q3 + 3 * (q3 - q1) AS upper_fence,
    if(total_amount < lower_fence, 'low', 'high') AS side
FROM billed JOIN quartiles USING (pickup_month)
WHERE total_amount < lower_fence - 0.005 OR total_amount > upper_fence + 0.005
