-- with: room_load
SELECT id, name, birthday, sex, room FROM student
