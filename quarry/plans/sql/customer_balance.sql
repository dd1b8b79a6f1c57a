-- with: rental_tables
SELECT cu.customer_id,
       CAST(coalesce(ch.fees, 0) + coalesce(ch.overdue, 0) - coalesce(pa.paid, 0) AS DECIMAL(18,2)) AS balance
FROM (SELECT DISTINCT customer_id FROM customer) cu
LEFT JOIN (
    SELECT r.customer_id, sum(f.rental_rate) AS fees,
           sum(CASE WHEN r.return_date IS NOT NULL THEN
                    greatest(floor((epoch(r.return_date) - epoch(r.rental_date)) / 86400) - f.rental_duration, 0) END) AS overdue
    FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
    WHERE r.rental_date <= TIMESTAMP '2024-09-01 00:00:00'
    GROUP BY r.customer_id
) ch ON ch.customer_id = cu.customer_id
LEFT JOIN (
    SELECT customer_id, sum(amount) AS paid FROM payment
    WHERE payment_date <= TIMESTAMP '2024-09-01 00:00:00' GROUP BY customer_id
) pa ON pa.customer_id = cu.customer_id
