-- with: rental_tables
SELECT actor_id, first_name, last_name, film_count, rank
FROM (
    SELECT fa.actor_id, a.first_name, a.last_name, count(*) AS film_count,
           CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
    FROM film_actor fa
    JOIN film_category fc ON fa.film_id = fc.film_id
    JOIN category c ON c.category_id = fc.category_id AND c.name = 'Children'
    LEFT JOIN actor a ON a.actor_id = fa.actor_id
    GROUP BY fa.actor_id, a.first_name, a.last_name
)
WHERE rank <= 3
