-- with: room_load
SELECT r.id, r.name FROM room r
WHERE (SELECT count(DISTINCT sex) FROM student s WHERE s.room = r.id) > 1
