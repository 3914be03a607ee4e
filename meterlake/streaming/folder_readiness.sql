-- How many of the five monthly files each landing folder holds.
SELECT
    folder,
    len(arrived)::INT AS months_arrived,
    len(arrived) = 5 AS is_ready,
    if(is_ready, latest, NULL) AS ready_at,
    [m FOR m IN ['2023-01', '2023-02', '2023-03', '2023-04', '2023-05']
        IF NOT list_contains(arrived, m)][1] AS first_missing_month
FROM (
    SELECT
        folder,
        list_distinct(list(if(is_usable, file_name[17:23], NULL))) AS arrived,
        max(modified_at) FILTER (is_usable) AS latest
    FROM (
        SELECT
            *,
            size_bytes > 0 AND file_name SIMILAR TO 'yellow_tripdata_2023-0[1-5][.]parquet'
                AS is_usable
        FROM landing_files
    )
    GROUP BY folder
)
