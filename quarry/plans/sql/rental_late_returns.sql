-- with: rental_tables
SELECT r.customer_id, count(*) AS late_rentals,
       CAST(sum(floor((epoch(r.return_date) - epoch(r.rental_date)) / 86400) - f.rental_duration) AS BIGINT) AS overdue_days
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE r.return_date IS NOT NULL
  AND floor((epoch(r.return_date) - epoch(r.rental_date)) / 86400) - f.rental_duration > 0
GROUP BY r.customer_id
