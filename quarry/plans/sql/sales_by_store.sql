-- with: rental_tables
SELECT t.store_id, ci.city || ',' || co.country AS store, m.first_name || ' ' || m.last_name AS manager, t.total_sales
FROM (SELECT i.store_id, CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_sales
      FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
      GROUP BY i.store_id) t
LEFT JOIN store s ON s.store_id = t.store_id
LEFT JOIN address ad ON s.address_id = ad.address_id
LEFT JOIN city ci ON ad.city_id = ci.city_id
LEFT JOIN country co ON ci.country_id = co.country_id
LEFT JOIN staff m ON m.staff_id = s.manager_staff_id
