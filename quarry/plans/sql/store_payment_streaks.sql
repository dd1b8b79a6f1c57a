-- with: rental_tables
, days AS (
    SELECT DISTINCT i.store_id, CAST(p.payment_date AS DATE) AS day
    FROM payment p JOIN rental r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
    WHERE p.payment_date IS NOT NULL AND i.store_id IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(day) OVER w = day - 1 THEN 0 ELSE 1 END AS begins
    FROM days WINDOW w AS (PARTITION BY store_id ORDER BY day)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY store_id ORDER BY day) AS n FROM marked
),
streaks AS (
    SELECT store_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM numbered GROUP BY store_id, n
)
SELECT store_id, first_day, last_day, days,
       first_day - lag(last_day) OVER (PARTITION BY store_id ORDER BY first_day) - 1 AS days_missing,
       row_number() OVER (PARTITION BY store_id ORDER BY days DESC, first_day) = 1 AS longest
FROM streaks
