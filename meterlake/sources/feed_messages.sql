-- Each meter message once, with the values of its payload and its status.
SELECT
    *,
    CASE
        WHEN payload IS NULL THEN 'withdrawal'
        WHEN body IS NULL THEN 'malformed'
        WHEN tpep_dropoff_datetime >= tpep_pickup_datetime
            AND VendorID IS NOT NULL AND total_amount IS NOT NULL THEN 'accepted'
        ELSE 'rejected'
    END AS status
FROM (
    SELECT
        *,
        if(json_type(body, 'VendorID') LIKE '%BIGINT',
           try_cast(body ->> 'VendorID' AS BIGINT), NULL) AS VendorID,
        if(json_type(body, 'passenger_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
           try_cast(body ->> 'passenger_count' AS DOUBLE), NULL) AS passenger_count,
        if(json_type(body, 'total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
           try_cast(body ->> 'total_amount' AS DOUBLE), NULL) AS total_amount,
        try_cast(regexp_extract(body ->> 'tpep_pickup_datetime',
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS tpep_pickup_datetime,
        try_cast(regexp_extract(body ->> 'tpep_dropoff_datetime',
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS tpep_dropoff_datetime
    FROM (
        SELECT DISTINCT
            *,
            if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS body
        FROM trip_feed
    )
)
