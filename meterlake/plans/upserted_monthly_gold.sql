-- Monthly Gold after the resent months, with what became of each month.
SELECT
    pickup_month,
    avg(total_amount) AS average_total_amount,
    count(*) AS trip_count,
    count(*) FILTER (total_amount < 0) AS negative_amount_count,
    change_kind
FROM (
    SELECT pickup_month, total_amount, 'kept' AS change_kind
    FROM valid_trips
    WHERE pickup_month NOT IN (SELECT pickup_month FROM valid_resent_trips)
    UNION ALL
    SELECT
        pickup_month,
        total_amount,
        if(pickup_month IN (SELECT pickup_month FROM valid_trips), 'updated', 'inserted')
    FROM valid_resent_trips
)
GROUP BY ALL
