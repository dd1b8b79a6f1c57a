-- Arrays made of a single row (vectors) and of several rows (matrices).
WITH shape AS (SELECT array_id, count(*) AS n FROM int_arrays GROUP BY array_id),
vectors AS (SELECT a.* FROM int_arrays a JOIN shape s USING (array_id) WHERE s.n = 1),
matrices AS (SELECT a.* FROM int_arrays a JOIN shape s USING (array_id) WHERE s.n > 1)
