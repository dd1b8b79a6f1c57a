WITH d AS (SELECT DISTINCT ON (change_id) * FROM flight_feed)
SELECT change_id, 'notnull:departure_date' AS rule FROM d WHERE departure_date IS NULL
UNION ALL SELECT change_id, 'range:age' FROM d WHERE age IS NULL OR age < 0 OR age > 120
UNION ALL SELECT change_id, 'domain:change_action' FROM d
          WHERE change_action IS NULL OR change_action NOT IN ('INSERT', 'DELETE')
UNION ALL SELECT change_id, 'domain:arrival_airport' FROM d WHERE arrival_airport IS NULL OR arrival_airport = '0'
