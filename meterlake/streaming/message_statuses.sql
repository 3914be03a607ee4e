-- Each meter message once, with its values and status.
SELECT
    message_id, trip_id,
    VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
    status
FROM feed_messages
