-- with: calorie_tokens
SELECT CAST(i - 1 AS INTEGER) AS percentile, qs[i] AS value
FROM (SELECT quantile_cont(value, list_transform(range(0, 101), lambda p: p / 100.0)) AS qs
      FROM vals HAVING count(*) > 0),
     range(1, 102) AS t(i)
WHERE qs[i] > 60
ORDER BY i
LIMIT 1
