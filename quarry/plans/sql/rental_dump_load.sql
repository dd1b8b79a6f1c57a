-- with: rental_tables
SELECT t.tname AS table_name,
       CAST(count(r.raw) FILTER (WHERE len(r.raw) = len(r.cols)) AS BIGINT) AS rows_loaded,
       CAST(count(r.raw) FILTER (WHERE len(r.raw) <> len(r.cols)) AS BIGINT) AS rows_rejected
FROM (SELECT DISTINCT regexp_replace(block_name, '_p\d{4}_\d{2}$', '') AS tname FROM blocks) t
LEFT JOIN block_rows r ON r.tname = t.tname
GROUP BY t.tname
