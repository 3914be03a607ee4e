-- Monthly Gold over each trip's winning message, unless that withdraws it.
SELECT
    date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    avg(total_amount) AS average_total_amount,
    count(*) AS trip_count,
    count(*) FILTER (total_amount < 0) AS negative_amount_count
FROM (
    SELECT *
    FROM feed_messages
    WHERE status IN ('accepted', 'withdrawal')
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC, message_id DESC) = 1
        AND status = 'accepted'
)
GROUP BY 1
