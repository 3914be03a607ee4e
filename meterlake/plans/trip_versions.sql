-- Each message that outranked all earlier ones of its trip, with the time it was current.
SELECT
    trip_id, (row_number() OVER arrival)::INT AS version_number, message_id, revision,
    VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
    status = 'withdrawal' AS is_withdrawn,
    received_at AS valid_from,
    lead(received_at) OVER arrival AS valid_to
FROM (
    SELECT *
    FROM feed_messages
    WHERE status IN ('accepted', 'withdrawal')
    QUALIFY [revision, message_id] = max([revision, message_id])
        OVER (PARTITION BY trip_id ORDER BY received_at, message_id)
)
WINDOW arrival AS (PARTITION BY trip_id ORDER BY received_at, message_id)
