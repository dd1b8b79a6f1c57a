-- with: rental_tables
SELECT f.film_id AS fid, f.title, f.description, c.name AS category, f.rental_rate AS price, f.length, f.rating,
       string_agg(a.first_name || ' ' || a.last_name, ', ' ORDER BY a.last_name, a.first_name, a.actor_id) AS actors
FROM film f
JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
JOIN film_actor fa ON fa.film_id = f.film_id JOIN actor a ON a.actor_id = fa.actor_id
GROUP BY f.film_id, f.title, f.description, c.name, f.rental_rate, f.length, f.rating
