-- with: census_clean
SELECT avg(age) AS mean_age FROM c WHERE sex = 'Male'
