-- with: rental_tables
SELECT s.staff_id AS id, s.first_name || ' ' || s.last_name AS name, ad.address, ad.postal_code AS zip_code,
       ad.phone, ci.city, co.country, s.store_id AS sid
FROM staff s JOIN address ad ON s.address_id = ad.address_id JOIN city ci ON ad.city_id = ci.city_id
JOIN country co ON ci.country_id = co.country_id
