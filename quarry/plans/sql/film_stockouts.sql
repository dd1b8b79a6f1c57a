-- with: rental_tables
, copies AS (
    SELECT DISTINCT inventory_id, film_id, store_id FROM inventory
),
runs AS (
    SELECT c.film_id, c.store_id, c.inventory_id, r.rental_date AS a,
           least(coalesce(r.return_date, TIMESTAMP '2024-09-01'), TIMESTAMP '2024-09-01') AS b
    FROM rental r JOIN copies c USING (inventory_id)
),
moments AS (
    SELECT film_id, store_id, a AS moment FROM runs WHERE a < b UNION SELECT film_id, store_id, b FROM runs WHERE a < b
),
pieces AS (
    SELECT film_id, store_id, moment, lead(moment) OVER (PARTITION BY film_id, store_id ORDER BY moment) AS until FROM moments
),
stock AS (
    SELECT film_id, store_id, count(*) AS copies FROM copies GROUP BY ALL
),
empty AS (
    SELECT p.film_id, p.store_id, s.copies, p.moment, p.until
    FROM pieces p JOIN stock s USING (film_id, store_id)
    JOIN runs r ON r.film_id = p.film_id AND r.store_id = p.store_id AND r.a <= p.moment AND r.b >= p.until
    WHERE p.until IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT r.inventory_id) = s.copies
),
marked AS (
    SELECT *, CASE WHEN lag(until) OVER w = moment THEN 0 ELSE 1 END AS begins
    FROM empty WINDOW w AS (PARTITION BY film_id, store_id ORDER BY moment)
),
periods AS (
    SELECT *, sum(begins) OVER (PARTITION BY film_id, store_id ORDER BY moment) AS n FROM marked
),
lengths AS (
    SELECT film_id, store_id, copies, n, (epoch_us(max(until)) - epoch_us(min(moment))) / 3600000000.0 AS hours
    FROM periods GROUP BY ALL
)
SELECT film_id, store_id, copies, count(*) AS periods, sum(hours) AS hours_out, max(hours) AS longest_hours
FROM lengths GROUP BY film_id, store_id, copies
