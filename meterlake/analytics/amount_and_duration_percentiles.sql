-- Exact percentiles of each month's amounts and durations.
SELECT
    pickup_month,
    measure_name,
    len(figures) AS value_count,
    figures[(25 * value_count + 99) // 100] AS p25,
    figures[(50 * value_count + 99) // 100] AS p50,
    figures[(75 * value_count + 99) // 100] AS p75,
    figures[(95 * value_count + 99) // 100] AS p95,
    figures[(99 * value_count + 99) // 100] AS p99
FROM (
    SELECT pickup_month, 'total_amount' AS measure_name, list_sort(list(total_amount)) AS figures
    FROM valid_trips
    WHERE isfinite(total_amount)
    GROUP BY pickup_month
    UNION ALL
    SELECT pickup_month, 'duration_seconds', list_sort(list(duration_seconds))
    FROM valid_trips
    GROUP BY pickup_month
)
