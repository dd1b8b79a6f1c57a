-- with: calorie_tokens
SELECT CAST(ps[i] AS DOUBLE) AS p, qs[i] AS value
FROM (SELECT [0.05, 0.25, 0.5, 0.75, 0.95] AS ps,
             quantile_cont(value, [0.05, 0.25, 0.5, 0.75, 0.95]) AS qs FROM vals HAVING count(*) > 0),
     range(1, 6) AS t(i)
