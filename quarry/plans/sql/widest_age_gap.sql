-- with: room_load
SELECT CAST(row_number() OVER (ORDER BY age_difference DESC, id) AS INTEGER) AS rank, id, name, age_difference
FROM (SELECT r.id, r.name, CAST(max(a.age) - min(a.age) AS INTEGER) AS age_difference
      FROM room r JOIN ages a ON a.id = r.id GROUP BY r.id, r.name)
ORDER BY age_difference DESC, id
LIMIT 5
