-- with: int_vectors
, numbered AS (SELECT array_id, vals, row_number() OVER (ORDER BY array_id) AS k FROM vectors),
pairs AS (SELECT l.array_id AS left_id, l.vals AS lv, r.vals AS rv
          FROM numbered l JOIN numbered r ON l.k % 2 = 1 AND r.k = l.k + 1)
SELECT left_id, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, lv[i] AS left_value, rv[j] AS right_value
FROM pairs, range(1, len(lv) + 1) AS ti(i), range(1, len(rv) + 1) AS tj(j)
