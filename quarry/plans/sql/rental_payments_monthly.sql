-- with: rental_tables
SELECT strftime(payment_date, '%Y-%m') AS month, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM payment GROUP BY 1
