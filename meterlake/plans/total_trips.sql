-- The number of trips in Silver.
SELECT count(*) AS total_trips FROM valid_trips
