-- The trips that each file contributes to Silver.
SELECT source_file, count(*) AS trip_count, strftime(file_month, '%Y-%m') AS pickup_month
FROM valid_trips
GROUP BY source_file, file_month
ORDER BY source_file
