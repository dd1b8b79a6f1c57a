-- with: int_vectors
SELECT array_id, row_idx, list_transform(vals, lambda x: CASE WHEN x > 3 AND x < 8 THEN -x ELSE x END) AS vals
FROM vectors
