-- with: rental_tables
SELECT c.name AS category_name, CAST(sum(fr.amount) AS DECIMAL(18,2)) AS total_revenue
FROM film_revenue fr JOIN film_category fc ON fr.film_id = fc.film_id JOIN category c ON fc.category_id = c.category_id
GROUP BY c.name
ORDER BY total_revenue DESC, category_name ASC
LIMIT 1
