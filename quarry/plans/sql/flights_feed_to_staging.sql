SELECT change_id, CAST(change_ts AS DATE) AS batch_date, row_index, passenger_id, departure_date, flight_status
FROM (SELECT DISTINCT ON (change_id) * FROM flight_feed)
WHERE change_action = 'INSERT'
