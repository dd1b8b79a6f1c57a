-- with: int_vectors
SELECT array_id, row_idx FROM matrices
WHERE list_has_any(vals, [2, 7]) OR list_has_any(vals, [0, 5])
