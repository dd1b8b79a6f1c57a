WITH s AS (
    SELECT *, TRY_CAST(strptime(trim(order_date), '%m/%d/%Y') AS DATE) AS od,
           TRY_CAST(strptime(trim(ship_date), '%m/%d/%Y') AS DATE) AS sd
    FROM retail_stage
)
SELECT DISTINCT source_file, row_id, rule FROM (
    SELECT source_file, row_id, 'date_format' AS rule FROM s WHERE od IS NULL OR sd IS NULL
    UNION ALL SELECT source_file, row_id, 'ship_before_order' FROM s WHERE sd < od
    UNION ALL SELECT source_file, row_id, 'notnull:postal_code' FROM s WHERE postal_code IS NULL
    UNION ALL SELECT source_file, row_id, 'notnull:profit' FROM s WHERE profit IS NULL
    UNION ALL
    SELECT source_file, row_id, 'conflicting_repeat' FROM (
        SELECT source_file, order_id, row_id,
               count(DISTINCT (order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city,
                               state, postal_code, region, product_id, category, sub_category, product_name, sales,
                               quantity, discount, profit)) AS n
        FROM retail_stage GROUP BY source_file, order_id, row_id) WHERE n > 1
    UNION ALL
    SELECT source_file, row_id, 'product_name_conflict' FROM retail_stage
    WHERE product_id IN (SELECT product_id FROM retail_stage GROUP BY product_id HAVING count(DISTINCT product_name) > 1)
)
