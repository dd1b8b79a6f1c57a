-- with: rental_tables
, active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month
    FROM rental WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
),
cohorts AS (
    SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id
),
sizes AS (
    SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort
),
spans AS (
    SELECT cohort, customers, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(month) FROM active)))) AS months_since
    FROM sizes
),
seen AS (
    SELECT c.cohort, date_diff('month', c.cohort, a.month) AS months_since, count(*) AS n
    FROM active a JOIN cohorts c USING (customer_id) GROUP BY ALL
)
SELECT strftime(s.cohort, '%Y-%m') AS cohort_month, s.months_since, s.customers, coalesce(n, 0) AS returned,
       coalesce(n, 0) / s.customers AS share
FROM spans s LEFT JOIN seen ON seen.cohort = s.cohort AND seen.months_since = s.months_since
