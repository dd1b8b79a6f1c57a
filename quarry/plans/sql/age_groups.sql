-- with: census_clean
SELECT CASE WHEN age >= 16 AND age < 35 THEN 'young' WHEN age >= 35 AND age < 70 THEN 'adult'
            WHEN age >= 70 AND age < 100 THEN 'retiree' END AS age_group, count(*) AS people
FROM c GROUP BY 1
