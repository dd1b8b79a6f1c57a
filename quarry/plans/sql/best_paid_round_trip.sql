SELECT min(level) AS level, max(salary_in_usd) AS salary_in_usd, min(employee_residence) AS employee_residence,
       count(*) AS n_tied
FROM (SELECT CASE experience_level WHEN 'MI' THEN 'middle' WHEN 'SE' THEN 'senior' END AS level,
             salary_in_usd, employee_residence FROM salaries) k
WHERE level IS NOT NULL AND salary_in_usd = (
    SELECT max(salary_in_usd) FROM salaries WHERE experience_level IN ('MI', 'SE'))
