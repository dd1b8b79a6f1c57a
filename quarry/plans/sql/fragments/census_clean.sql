-- Census rows with text trimmed of white space and the income class without a trailing dot.
WITH c AS (
    SELECT age,
           regexp_replace(workclass, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS workclass,
           regexp_replace(education, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS education,
           education_num,
           regexp_replace(marital_status, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS marital_status,
           regexp_replace(occupation, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS occupation,
           regexp_replace(relationship, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS relationship,
           regexp_replace(race, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS race,
           regexp_replace(sex, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS sex,
           capital_gain, capital_loss, hours_per_week,
           regexp_replace(native_country, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS native_country,
           regexp_replace(regexp_replace(salary, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '\.$', '') AS salary
    FROM census
)
