-- Each stored column of the monthly tables beside January's.
WITH stored AS (
    SELECT 'trips_2023_01' AS table_name, *, row_number() OVER () AS nth FROM (DESCRIBE trips_2023_01)
    UNION ALL
    SELECT 'trips_2023_02' AS table_name, *, row_number() OVER () AS nth FROM (DESCRIBE trips_2023_02)
    UNION ALL
    SELECT 'trips_2023_03' AS table_name, *, row_number() OVER () AS nth FROM (DESCRIBE trips_2023_03)
    UNION ALL
    SELECT 'trips_2023_04' AS table_name, *, row_number() OVER () AS nth FROM (DESCRIBE trips_2023_04)
    UNION ALL
    SELECT 'trips_2023_05' AS table_name, *, row_number() OVER () AS nth FROM (DESCRIBE trips_2023_05)
)
SELECT
    stored.table_name,
    stored.column_name,
    stored.nth::INT AS column_position,
    CASE stored.column_type
        WHEN 'INTEGER' THEN 'int'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(stored.column_type)
    END AS data_type,
    stored.column_type <> january.column_type AS type_changed,
    stored.column_name <> january.column_name AS spelling_changed
FROM stored
LEFT JOIN stored AS january
    ON january.table_name = 'trips_2023_01'
    AND lower(january.column_name) = lower(stored.column_name)
