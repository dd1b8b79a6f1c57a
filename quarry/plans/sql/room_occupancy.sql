-- with: room_load
SELECT r.id, r.name, (SELECT count(*) FROM student s WHERE s.room = r.id) AS student_count_in_room FROM room r
