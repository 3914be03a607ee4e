-- The columns that a folder and a table have once Silver has replaced their contents.
SELECT
    unnest(['path', 'table']) AS target,
    column_name,
    column_position::INT AS column_position,
    row_count,
    if(column_name = 'passenger_count', with_passengers, row_count) AS filled_count
FROM (
    SELECT
        unnest(['VendorID', 'passenger_count', 'total_amount', 'tpep_pickup_datetime',
                'tpep_dropoff_datetime', 'pickup_month', 'pickup_hour', 'source_file',
                'ingested_at']) AS column_name,
        unnest(range(1, 10)) AS column_position,
        count(*) AS row_count,
        count(passenger_count) AS with_passengers
    FROM valid_trips
)
