SELECT count(*) AS rows, avg(salary_in_usd) AS mean_salary_in_usd, max(salary_in_usd) AS max_salary_in_usd
FROM salaries
