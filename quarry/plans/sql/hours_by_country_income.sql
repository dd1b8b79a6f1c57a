-- with: census_clean
SELECT native_country, avg(hours_per_week) FILTER (WHERE salary = '<=50K') AS le_50k,
       avg(hours_per_week) FILTER (WHERE salary = '>50K') AS gt_50k
FROM c WHERE native_country IS NOT NULL AND native_country <> '?'
GROUP BY native_country
