-- with: rental_tables
SELECT ci.city, count(*) FILTER (WHERE cu.active = 1) AS active_customers,
       count(*) FILTER (WHERE cu.active = 0) AS inactive_customers
FROM customer cu JOIN address ad ON cu.address_id = ad.address_id JOIN city ci ON ad.city_id = ci.city_id
GROUP BY ci.city
