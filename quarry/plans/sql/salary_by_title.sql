SELECT CAST(row_number() OVER (ORDER BY avg_salary DESC NULLS LAST, job_title) AS INTEGER) AS row_id,
       job_title, avg_salary, min_salary, max_salary
FROM (SELECT job_title, avg(salary_in_usd) AS avg_salary, min(salary_in_usd) AS min_salary,
             max(salary_in_usd) AS max_salary
      FROM salaries GROUP BY job_title)
