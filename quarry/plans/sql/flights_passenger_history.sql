SELECT s.passenger_id, count(*) AS flights, min(s.departure_date) AS first_departure,
       max(s.departure_date) AS last_departure
FROM (
    SELECT arg_max({'action': change_action, 'passenger_id': passenger_id, 'departure_date': departure_date},
                   (change_ts, CASE WHEN change_action = 'INSERT' THEN 1 ELSE 0 END, change_id)) AS s
    FROM (SELECT DISTINCT ON (change_id) * FROM flight_feed)
    WHERE change_ts <= TIMESTAMP '2024-02-15 00:00:00'
    GROUP BY row_index
)
WHERE s.action = 'INSERT' AND s.passenger_id IS NOT NULL
GROUP BY s.passenger_id
