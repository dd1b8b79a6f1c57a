-- with: census_clean
SELECT grp, men, high_earners, CAST(high_earners AS DOUBLE) / nullif(men, 0) AS rate,
       CASE WHEN mh > sh THEN 'married' WHEN sh > mh THEN 'single' ELSE 'tie' END AS leader
FROM (
    SELECT count(*) FILTER (WHERE marital_status LIKE 'Married%') AS m,
           count(*) FILTER (WHERE marital_status LIKE 'Married%' AND salary = '>50K') AS mh,
           count(*) FILTER (WHERE marital_status IN ('Never-married', 'Divorced', 'Separated', 'Widowed')) AS s,
           count(*) FILTER (WHERE marital_status IN ('Never-married', 'Divorced', 'Separated', 'Widowed')
                            AND salary = '>50K') AS sh
    FROM c WHERE sex = 'Male'
) t,
LATERAL (VALUES ('married', t.m, t.mh), ('single', t.s, t.sh)) AS v(grp, men, high_earners)
