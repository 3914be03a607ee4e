-- Whether each delivered table has the required columns.
WITH stored AS (
    SELECT 'trips_2023_01' AS table_name, column_name FROM (DESCRIBE trips_2023_01)
    UNION ALL
    SELECT 'trips_2023_02' AS table_name, column_name FROM (DESCRIBE trips_2023_02)
    UNION ALL
    SELECT 'trips_2023_03' AS table_name, column_name FROM (DESCRIBE trips_2023_03)
    UNION ALL
    SELECT 'trips_2023_04' AS table_name, column_name FROM (DESCRIBE trips_2023_04)
    UNION ALL
    SELECT 'trips_2023_05' AS table_name, column_name FROM (DESCRIBE trips_2023_05)
    UNION ALL
    SELECT 'green_trips' AS table_name, column_name FROM (DESCRIBE green_trips)
    UNION ALL
    SELECT 'resent_trips' AS table_name, column_name FROM (DESCRIBE resent_trips)
),
verdicts AS (
    SELECT
        table_name,
        ['VendorID', 'passenger_count', 'total_amount', 'tpep_dropoff_datetime',
         'tpep_pickup_datetime'] AS required,
        [c FOR c IN required IF NOT list_contains(present, c)] AS absent,
        [c FOR c IN present IF NOT list_contains(required, c)] AS extra
    FROM (SELECT table_name, list(column_name) AS present FROM stored GROUP BY ALL)
)
SELECT
    table_name,
    len(absent) = 0 AS accepted,
    if(accepted, NULL, 'Missing required columns: ' || array_to_string(absent, ', '))
        AS error_message,
    len(extra)::INT AS extra_column_count
FROM verdicts
