-- with: rental_tables
SELECT c.name AS category_name, count(*) AS film_count
FROM film_category fc JOIN category c ON fc.category_id = c.category_id
GROUP BY c.name
