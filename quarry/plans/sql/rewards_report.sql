-- with: rental_tables
SELECT cu.* FROM customer cu
WHERE cu.customer_id IN (
    SELECT customer_id FROM payment
    WHERE CAST(payment_date AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    GROUP BY customer_id HAVING count(*) > 7 AND sum(amount) > 20.00
)
