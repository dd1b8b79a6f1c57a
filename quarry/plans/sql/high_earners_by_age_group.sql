-- with: census_clean
SELECT g.age_group, coalesce(t.high_earners, 0) AS high_earners, coalesce(t.people, 0) AS people,
       CAST(coalesce(t.high_earners, 0) AS DOUBLE) / nullif(coalesce(t.people, 0), 0) AS rate,
       row_number() OVER (ORDER BY coalesce(t.high_earners, 0) DESC, g.ord) = 1 AS is_leader
FROM (VALUES (0, 'young'), (1, 'adult'), (2, 'retiree')) AS g(ord, age_group)
LEFT JOIN (
    SELECT CASE WHEN age >= 16 AND age < 35 THEN 'young' WHEN age >= 35 AND age < 70 THEN 'adult'
                WHEN age >= 70 AND age < 100 THEN 'retiree' END AS age_group,
           count(*) FILTER (WHERE salary = '>50K') AS high_earners, count(*) AS people
    FROM c GROUP BY 1
) t ON t.age_group = g.age_group
