-- with: rental_tables
SELECT a.actor_id, a.first_name, a.last_name,
       (SELECT string_agg(entry, ', ' ORDER BY cat, entry)
        FROM (SELECT c.name AS cat,
                     c.name || ': ' || string_agg(DISTINCT f.title, ', ' ORDER BY f.title) AS entry
              FROM film_actor fa JOIN film f ON f.film_id = fa.film_id
              JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
              WHERE fa.actor_id = a.actor_id
              GROUP BY c.name)) AS film_info
FROM actor a
