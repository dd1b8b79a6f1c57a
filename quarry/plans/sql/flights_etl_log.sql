WITH d AS (SELECT DISTINCT ON (change_id) *, CAST(change_ts AS DATE) AS batch_date FROM flight_feed),
per_batch AS (SELECT batch_date, count(*) FILTER (WHERE change_action = 'INSERT') AS staged FROM d GROUP BY batch_date)
SELECT batch_date, 'raw_to_staging' AS procedure_name, 'STG_FLIGHTS' AS table_name, staged AS rows_inserted,
       CAST(NULL AS BIGINT) AS rows_updated
FROM per_batch
UNION ALL
SELECT batch_date, 'staging_to_analytics', 'FACT_FLIGHTS', staged, CAST(NULL AS BIGINT) FROM per_batch
