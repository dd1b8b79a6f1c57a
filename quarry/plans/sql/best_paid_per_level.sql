SELECT s.experience_level, max(s.salary_in_usd) AS biggest_salary, min(s.employee_residence) AS employee_residence
FROM salaries s
JOIN (SELECT experience_level, max(salary_in_usd) AS m FROM salaries GROUP BY experience_level) t
  ON s.experience_level = t.experience_level AND s.salary_in_usd = t.m
GROUP BY s.experience_level
