-- with: rental_tables
SELECT film_id, term, list_sort(list(pos)) AS positions
FROM (
    SELECT film_id, lower(t.term) AS term, CAST(t.pos AS INTEGER) AS pos
    FROM (SELECT film_id, regexp_extract_all(title || ' ' || coalesce(description, ''), '[\p{L}\p{N}]+') AS terms FROM film),
         LATERAL (SELECT unnest(terms) AS term, generate_subscripts(terms, 1) AS pos) t
)
WHERE term NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it', 'of', 'on', 'or',
                   'the', 'to', 'with')
GROUP BY film_id, term
