-- with: rental_tables
SELECT strftime(p.payment_date, '%Y-%m') AS month, i.store_id, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_amount
FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2
