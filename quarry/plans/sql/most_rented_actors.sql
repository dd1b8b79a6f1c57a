-- with: rental_tables
SELECT CAST(row_number() OVER (ORDER BY rental_count DESC, actor_id) AS INTEGER) AS rank,
       actor_id, first_name, last_name, rental_count
FROM (
    SELECT fa.actor_id, any_value(a.first_name) AS first_name, any_value(a.last_name) AS last_name,
           count(*) AS rental_count
    FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
    JOIN film_actor fa ON fa.film_id = i.film_id
    LEFT JOIN actor a ON a.actor_id = fa.actor_id
    GROUP BY fa.actor_id
)
ORDER BY rental_count DESC, actor_id
LIMIT 10
