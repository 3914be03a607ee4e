-- Revenue and tips by payment type, for each day and each month.
SELECT
    gold_table,
    date_trunc(period, tpep_pickup_datetime)::DATE AS period_start,
    payment_type,
    count(*) AS trip_count,
    count(*) FILTER (tip_amount > 0) AS tipped_count,
    sum(total_amount) AS revenue,
    sum(tip_amount) AS tips,
    sum(tip_amount) / count(*) AS average_tip
FROM valid_trips,
    (VALUES ('daily_payments', 'day'), ('monthly_payments', 'month')) AS periods(gold_table, period)
WHERE isfinite(total_amount) AND total_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY ALL
