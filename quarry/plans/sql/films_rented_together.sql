-- with: rental_tables
, rented AS (
    SELECT DISTINCT r.customer_id, i.film_id FROM rental r JOIN inventory i USING (inventory_id)
    WHERE r.customer_id IS NOT NULL AND i.film_id IS NOT NULL
),
pairs AS (
    SELECT a.film_id, b.film_id AS other_film_id, count(*) AS customers_both
    FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY customers_both DESC, other_film_id) AS position FROM pairs
)
SELECT film_id, position, other_film_id, customers_both,
       customers_both / (SELECT count(*) FROM rented r WHERE r.film_id = ranked.film_id) AS share
FROM ranked WHERE position <= 5
