-- with: room_load
SELECT CAST(row_number() OVER (ORDER BY avg_age ASC NULLS LAST, id) AS INTEGER) AS rank, id, name, avg_age
FROM (SELECT r.id, r.name, (SELECT avg(age) FROM ages a WHERE a.id = r.id) AS avg_age FROM room r)
ORDER BY avg_age ASC NULLS LAST, id
LIMIT 5
