-- The share of each party size by month and hour of day.
SELECT
    pickup_month,
    pickup_hour,
    count(*) AS trip_count,
    avg((party = 'missing')::INT) AS share_missing,
    avg((party = 'zero')::INT) AS share_zero,
    avg((party = 'one')::INT) AS share_one,
    avg((party = 'two')::INT) AS share_two,
    avg((party = 'more')::INT) AS share_more,
    avg((party = 'other')::INT) AS share_other
FROM (
    SELECT
        *,
        CASE
            WHEN passenger_count IS NULL THEN 'missing'
            WHEN passenger_count = 0 THEN 'zero'
            WHEN passenger_count = 1 THEN 'one'
            WHEN passenger_count = 2 THEN 'two'
            WHEN passenger_count > 2 AND isfinite(passenger_count) THEN 'more'
            ELSE 'other'
        END AS party
    FROM valid_trips
)
GROUP BY ALL
