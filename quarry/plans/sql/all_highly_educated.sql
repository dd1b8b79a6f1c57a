-- with: census_clean
SELECT count(*) AS cohort_rows,
       coalesce(bool_and(coalesce(education IN ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', 'Masters',
                                                'Doctorate'), false)), true) AS all_in_levels
FROM c WHERE salary = '>50K'
