WITH old AS (
    SELECT * FROM flight_feed WHERE change_ts <= TIMESTAMP '2024-02-15'
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY change_ts DESC, change_action = 'INSERT' DESC, change_id DESC) = 1
),
new AS (
    SELECT * FROM flight_feed WHERE change_ts <= TIMESTAMP '2024-03-15'
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY change_ts DESC, change_action = 'INSERT' DESC, change_id DESC) = 1
),
a AS (SELECT * FROM old WHERE change_action = 'INSERT'),
b AS (SELECT * FROM new WHERE change_action = 'INSERT'),
compared AS (
    SELECT coalesce(a.row_index, b.row_index) AS row_index,
           CASE WHEN a.row_index IS NULL THEN 'added' WHEN b.row_index IS NULL THEN 'removed' ELSE 'changed' END AS change,
           a.flight_status AS old_status, b.flight_status AS new_status, list_filter([
        CASE WHEN a.age IS DISTINCT FROM b.age THEN 'age' END,
        CASE WHEN a.airport_continent IS DISTINCT FROM b.airport_continent THEN 'airport_continent' END,
        CASE WHEN a.airport_country_code IS DISTINCT FROM b.airport_country_code THEN 'airport_country_code' END,
        CASE WHEN a.airport_name IS DISTINCT FROM b.airport_name THEN 'airport_name' END,
        CASE WHEN a.arrival_airport IS DISTINCT FROM b.arrival_airport THEN 'arrival_airport' END,
        CASE WHEN a.continents IS DISTINCT FROM b.continents THEN 'continents' END,
        CASE WHEN a.country_name IS DISTINCT FROM b.country_name THEN 'country_name' END,
        CASE WHEN a.departure_date IS DISTINCT FROM b.departure_date THEN 'departure_date' END,
        CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END,
        CASE WHEN a.flight_status IS DISTINCT FROM b.flight_status THEN 'flight_status' END,
        CASE WHEN a.gender IS DISTINCT FROM b.gender THEN 'gender' END,
        CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
        CASE WHEN a.nationality IS DISTINCT FROM b.nationality THEN 'nationality' END,
        CASE WHEN a.passenger_id IS DISTINCT FROM b.passenger_id THEN 'passenger_id' END,
        CASE WHEN a.passenger_status IS DISTINCT FROM b.passenger_status THEN 'passenger_status' END,
        CASE WHEN a.pilot_name IS DISTINCT FROM b.pilot_name THEN 'pilot_name' END,
        CASE WHEN a.ticket_type IS DISTINCT FROM b.ticket_type THEN 'ticket_type' END
        ], lambda name: name IS NOT NULL) AS names
    FROM a FULL JOIN b ON a.row_index = b.row_index
)
SELECT row_index, change, CASE WHEN change = 'changed' THEN names ELSE [] END AS changed_columns, old_status, new_status
FROM compared WHERE change <> 'changed' OR len(names) > 0
