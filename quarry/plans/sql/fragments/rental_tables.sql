-- Typed rental tables parsed from the dump lines (DuckDB dialect).
-- A block: a COPY header, its data lines, up to the next line that is exactly \.
WITH markers AS (
    SELECT dump_file, line_no, line,
           regexp_matches(line, '^COPY\s+(?:\w+\.)?(\w+)\s*\(([^)]*)\)\s+FROM\s+stdin;\s*$') AS is_header,
           line = '\.' AS is_end
    FROM rental_dump
    WHERE line LIKE 'COPY%' OR line = '\.'
),
file_ends AS (
    SELECT dump_file, max(line_no) + 1 AS file_end FROM rental_dump GROUP BY dump_file
),
blocks AS (
    SELECT h.dump_file, h.line_no AS start_no,
           regexp_extract(h.line, '^COPY\s+(?:\w+\.)?(\w+)\s*\(([^)]*)\)', 1) AS block_name,
           list_transform(string_split(regexp_extract(h.line, '^COPY\s+(?:\w+\.)?(\w+)\s*\(([^)]*)\)', 2), ','),
                          lambda c: trim(c)) AS cols,
           least(coalesce((SELECT min(e.line_no) FROM markers e
                           WHERE e.dump_file = h.dump_file AND e.is_end AND e.line_no > h.line_no), f.file_end),
                 coalesce((SELECT min(n.line_no) FROM markers n
                           WHERE n.dump_file = h.dump_file AND n.is_header AND n.line_no > h.line_no), f.file_end)) AS end_no
    FROM markers h JOIN file_ends f USING (dump_file)
    WHERE h.is_header
),
block_rows AS (
    SELECT l.dump_file, l.line_no, b.block_name,
           regexp_replace(b.block_name, '_p\d{4}_\d{2}$', '') AS tname,
           b.cols, string_split(l.line, chr(9)) AS raw
    FROM rental_dump l
    JOIN blocks b ON l.dump_file = b.dump_file AND l.line_no > b.start_no AND l.line_no < b.end_no
),
recs AS (
    SELECT tname, map(cols, list_transform(raw, lambda x: CASE WHEN x = '\N' THEN NULL ELSE
               replace(replace(replace(replace(replace(x, '\\', chr(1)), '\t', chr(9)), '\n', chr(10)),
                       '\r', chr(13)), chr(1), '\') END)) AS m
    FROM block_rows
    WHERE len(raw) = len(cols)
),
category AS (SELECT TRY_CAST(m['category_id'] AS BIGINT) AS category_id, m['name'] AS name FROM recs WHERE tname = 'category'),
actor AS (SELECT TRY_CAST(m['actor_id'] AS BIGINT) AS actor_id, m['first_name'] AS first_name, m['last_name'] AS last_name FROM recs WHERE tname = 'actor'),
film AS (SELECT TRY_CAST(m['film_id'] AS BIGINT) AS film_id, m['title'] AS title, m['description'] AS description,
                TRY_CAST(m['release_year'] AS INTEGER) AS release_year, TRY_CAST(m['rental_duration'] AS INTEGER) AS rental_duration,
                TRY_CAST(m['rental_rate'] AS DECIMAL(4,2)) AS rental_rate, TRY_CAST(m['length'] AS INTEGER) AS length,
                TRY_CAST(m['replacement_cost'] AS DECIMAL(5,2)) AS replacement_cost, m['rating'] AS rating
         FROM recs WHERE tname = 'film'),
film_actor AS (SELECT TRY_CAST(m['actor_id'] AS BIGINT) AS actor_id, TRY_CAST(m['film_id'] AS BIGINT) AS film_id FROM recs WHERE tname = 'film_actor'),
film_category AS (SELECT TRY_CAST(m['film_id'] AS BIGINT) AS film_id, TRY_CAST(m['category_id'] AS BIGINT) AS category_id FROM recs WHERE tname = 'film_category'),
inventory AS (SELECT TRY_CAST(m['inventory_id'] AS BIGINT) AS inventory_id, TRY_CAST(m['film_id'] AS BIGINT) AS film_id,
                     TRY_CAST(m['store_id'] AS BIGINT) AS store_id FROM recs WHERE tname = 'inventory'),
rental AS (SELECT TRY_CAST(m['rental_id'] AS BIGINT) AS rental_id,
                  TRY_CAST(replace(m['rental_date'], '+00', '') AS TIMESTAMP) AS rental_date,
                  TRY_CAST(m['inventory_id'] AS BIGINT) AS inventory_id, TRY_CAST(m['customer_id'] AS BIGINT) AS customer_id,
                  TRY_CAST(replace(m['return_date'], '+00', '') AS TIMESTAMP) AS return_date,
                  TRY_CAST(m['staff_id'] AS BIGINT) AS staff_id FROM recs WHERE tname = 'rental'),
payment AS (SELECT TRY_CAST(m['payment_id'] AS BIGINT) AS payment_id, TRY_CAST(m['customer_id'] AS BIGINT) AS customer_id,
                   TRY_CAST(m['rental_id'] AS BIGINT) AS rental_id, TRY_CAST(m['amount'] AS DECIMAL(5,2)) AS amount,
                   TRY_CAST(replace(m['payment_date'], '+00', '') AS TIMESTAMP) AS payment_date FROM recs WHERE tname = 'payment'),
customer AS (SELECT TRY_CAST(m['customer_id'] AS BIGINT) AS customer_id, TRY_CAST(m['store_id'] AS BIGINT) AS store_id,
                    m['first_name'] AS first_name, m['last_name'] AS last_name, m['email'] AS email,
                    TRY_CAST(m['address_id'] AS BIGINT) AS address_id,
                    CASE m['activebool'] WHEN 't' THEN true WHEN 'f' THEN false END AS activebool,
                    TRY_CAST(m['create_date'] AS DATE) AS create_date,
                    TRY_CAST(replace(m['last_update'], '+00', '') AS TIMESTAMP) AS last_update,
                    TRY_CAST(m['active'] AS INTEGER) AS active FROM recs WHERE tname = 'customer'),
address AS (SELECT TRY_CAST(m['address_id'] AS BIGINT) AS address_id, m['address'] AS address, m['postal_code'] AS postal_code,
                   m['phone'] AS phone, TRY_CAST(m['city_id'] AS BIGINT) AS city_id FROM recs WHERE tname = 'address'),
city AS (SELECT TRY_CAST(m['city_id'] AS BIGINT) AS city_id, m['city'] AS city, TRY_CAST(m['country_id'] AS BIGINT) AS country_id FROM recs WHERE tname = 'city'),
country AS (SELECT TRY_CAST(m['country_id'] AS BIGINT) AS country_id, m['country'] AS country FROM recs WHERE tname = 'country'),
store AS (SELECT TRY_CAST(m['store_id'] AS BIGINT) AS store_id, TRY_CAST(m['manager_staff_id'] AS BIGINT) AS manager_staff_id,
                 TRY_CAST(m['address_id'] AS BIGINT) AS address_id FROM recs WHERE tname = 'store'),
staff AS (SELECT TRY_CAST(m['staff_id'] AS BIGINT) AS staff_id, m['first_name'] AS first_name, m['last_name'] AS last_name,
                 TRY_CAST(m['address_id'] AS BIGINT) AS address_id, TRY_CAST(m['store_id'] AS BIGINT) AS store_id FROM recs WHERE tname = 'staff'),
film_revenue AS (
    SELECT i.film_id, sum(p.amount) AS amount
    FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
    GROUP BY i.film_id
)
