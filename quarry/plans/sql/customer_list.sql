-- with: rental_tables
SELECT cu.customer_id AS id, cu.first_name || ' ' || cu.last_name AS name, ad.address, ad.postal_code AS zip_code,
       ad.phone, ci.city, co.country, CASE WHEN cu.activebool THEN 'active' ELSE '' END AS notes, cu.store_id AS sid
FROM customer cu JOIN address ad ON cu.address_id = ad.address_id JOIN city ci ON ad.city_id = ci.city_id
JOIN country co ON ci.country_id = co.country_id
