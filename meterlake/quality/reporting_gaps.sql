-- Neighbouring pickups of one vendor that lie more than four hours apart.
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (
    SELECT
        VendorID,
        lag(tpep_pickup_datetime) OVER (PARTITION BY VendorID ORDER BY tpep_pickup_datetime)
            AS gap_start,
        tpep_pickup_datetime AS gap_end
    FROM valid_trips
)
WHERE gap_end > gap_start + INTERVAL 4 HOURS
