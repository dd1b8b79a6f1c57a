SELECT array_id, vals, count(*) AS copies FROM int_arrays GROUP BY array_id, vals
