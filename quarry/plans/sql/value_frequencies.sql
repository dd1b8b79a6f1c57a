SELECT array_id, row_idx, v AS value, CAST(count(*) AS INTEGER) AS frequency
FROM (SELECT array_id, row_idx, unnest(vals) AS v FROM int_arrays)
GROUP BY array_id, row_idx, v
