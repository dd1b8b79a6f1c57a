-- with: census_clean
SELECT sex, count(*) AS people FROM c GROUP BY sex
