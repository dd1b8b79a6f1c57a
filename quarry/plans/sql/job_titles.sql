SELECT job_title, (SELECT count(DISTINCT job_title) FROM salaries) AS n_titles
FROM (SELECT DISTINCT job_title FROM salaries)
