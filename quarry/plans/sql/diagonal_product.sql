SELECT array_id, coalesce(product(CAST(d AS DOUBLE)) FILTER (WHERE d IS NOT NULL AND d <> 0), 1.0) AS product
FROM (SELECT array_id, CASE WHEN row_idx < len(vals) THEN vals[row_idx + 1] END AS d FROM int_arrays)
GROUP BY array_id
