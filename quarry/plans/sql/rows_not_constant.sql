SELECT array_id, row_idx, vals FROM int_arrays WHERE len(list_distinct(vals)) >= 2
