SELECT array_id, row_idx,
       list_max(list_filter(vals, lambda x, i: i > 1 AND vals[i - 1] = 0)) AS value
FROM int_arrays
