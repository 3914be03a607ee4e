-- Each trip's winning message, unless that withdraws it.
SELECT
    trip_id, revision, message_id, cab_id,
    VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
FROM feed_messages
WHERE status IN ('accepted', 'withdrawal')
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC, message_id DESC) = 1
    AND status = 'accepted'
