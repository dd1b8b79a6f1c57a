SELECT a.array_id, a.row_idx, list_sort(a.vals) = list_sort(b.vals) AS same
FROM int_arrays a JOIN int_arrays b ON a.array_id = b.array_id AND b.row_idx = a.row_idx + 1
