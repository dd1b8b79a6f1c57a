-- with: int_vectors
SELECT array_id, list_transform(vals, lambda x: CASE WHEN x = list_max(vals) THEN CAST(0 AS BIGINT) ELSE x END) AS vals
FROM vectors
