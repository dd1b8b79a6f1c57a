-- with: census_clean
SELECT CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE native_country IS NOT NULL AND native_country <> '?'
                                                AND native_country = 'Poland')
       / CAST(nullif(count(*) FILTER (WHERE native_country IS NOT NULL AND native_country <> '?'), 0) AS DOUBLE)
       AS percent
FROM c
