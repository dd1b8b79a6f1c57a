-- Loaded rooms (lowest rec_no per id) and valid students (lowest valid rec_no per id).
WITH room AS (SELECT id, arg_min(name, rec_no) AS name FROM rooms GROUP BY id),
checked AS (
    SELECT s.rec_no, s.id, s.name, TRY_CAST(substr(s.birthday, 1, 10) AS DATE) AS birthday,
           upper(regexp_replace(s.sex, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS sex, s.room
    FROM students s
    WHERE TRY_CAST(substr(s.birthday, 1, 10) AS DATE) IS NOT NULL
      AND upper(regexp_replace(s.sex, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('M', 'F')
      AND (s.room IS NULL OR s.room IN (SELECT id FROM room))
),
student AS (
    SELECT id, arg_min(name, rec_no) AS name, arg_min(birthday, rec_no) AS birthday,
           arg_min(sex, rec_no) AS sex, arg_min(room, rec_no) AS room
    FROM checked GROUP BY id
),
ages AS (
    SELECT room AS id,
           CAST(year(DATE '2025-01-01') - year(birthday)
                - CASE WHEN month(birthday) > 1 OR (month(birthday) = 1 AND day(birthday) > 1) THEN 1 ELSE 0 END
                AS INTEGER) AS age
    FROM student WHERE room IS NOT NULL
)
