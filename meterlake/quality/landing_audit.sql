-- Each folder's expected and found Parquet files.
SELECT
    folder,
    file_name,
    CASE
        WHEN size_bytes IS NULL THEN 'missing'
        WHEN is_expected THEN 'present'
        ELSE 'unexpected'
    END AS status,
    size_bytes
FROM (
    SELECT
        folder,
        printf('yellow_tripdata_2023-%02d.parquet', unnest(range(1, 6))) AS file_name,
        true AS is_expected
    FROM (SELECT DISTINCT folder FROM landing_files)
)
FULL JOIN (SELECT * FROM landing_files WHERE file_name LIKE '%.parquet') USING (folder, file_name)
ORDER BY folder, file_name
