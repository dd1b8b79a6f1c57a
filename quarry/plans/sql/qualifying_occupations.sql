-- with: census_clean
SELECT occupation, count(*) AS people, avg(age) AS mean_age, CAST(min(hours_per_week) AS INTEGER) AS min_hours,
       avg(age) <= 40 AND min(hours_per_week) > 5 AS qualifies
FROM c GROUP BY occupation
