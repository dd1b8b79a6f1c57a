SELECT row_index, s.passenger_id, s.departure_date, s.flight_status
FROM (
    SELECT row_index,
           arg_max({'action': change_action, 'passenger_id': passenger_id, 'departure_date': departure_date,
                    'flight_status': flight_status},
                   (change_ts, CASE WHEN change_action = 'INSERT' THEN 1 ELSE 0 END, change_id)) AS s
    FROM (SELECT DISTINCT ON (change_id) * FROM flight_feed)
    WHERE change_ts <= TIMESTAMP '2024-02-15 00:00:00'
    GROUP BY row_index
)
WHERE s.action = 'INSERT'
