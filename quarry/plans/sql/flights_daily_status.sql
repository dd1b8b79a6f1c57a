SELECT CAST(change_ts AS DATE) AS batch_date, flight_status, count(*) AS flights
FROM (SELECT DISTINCT ON (change_id) * FROM flight_feed)
WHERE change_action = 'INSERT'
GROUP BY 1, 2
