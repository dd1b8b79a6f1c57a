-- with: rental_tables
SELECT city_group, category_name, total_duration_days
FROM (
    SELECT city_group, category_name, total_duration_days,
           max(total_duration_days) OVER (PARTITION BY city_group) AS best
    FROM (
        SELECT CASE WHEN lower(substr(ci.city, 1, 1)) = 'a' THEN 'starts_with_a'
                    WHEN ci.city LIKE '%-%' THEN 'has_dash' ELSE 'none' END AS city_group,
               c.name AS category_name, CAST(sum(f.rental_duration) AS BIGINT) AS total_duration_days
        FROM rental r
        JOIN customer cu ON r.customer_id = cu.customer_id
        JOIN address ad ON cu.address_id = ad.address_id
        JOIN city ci ON ad.city_id = ci.city_id
        JOIN inventory i ON r.inventory_id = i.inventory_id
        JOIN film f ON f.film_id = i.film_id
        JOIN film_category fc ON fc.film_id = f.film_id
        JOIN category c ON c.category_id = fc.category_id
        GROUP BY 1, 2
    )
)
WHERE total_duration_days = best
