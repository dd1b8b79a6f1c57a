-- with: census_clean
SELECT CAST(max(hours_per_week) AS INTEGER) AS max_hours, count(*) AS workers,
       CAST(count(*) FILTER (WHERE salary = '>50K') AS DOUBLE) / count(*) AS high_earner_share
FROM c WHERE hours_per_week = (SELECT max(hours_per_week) FROM c)
