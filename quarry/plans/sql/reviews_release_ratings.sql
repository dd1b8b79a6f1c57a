WITH rated AS (
    SELECT DISTINCT * FROM app_reviews
),
releases AS (
    SELECT *, CASE WHEN regexp_full_match(trim(appVersion, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]+\.[0-9]+\.[0-9]+')
                   THEN list_transform(string_split(trim(appVersion, ' ' || chr(9) || chr(10) || chr(13)), '.'), lambda n: CAST(n AS HUGEINT))
              END AS numbers
    FROM rated
),
totals AS (
    SELECT numbers, count(*) AS reviews, avg(score) AS mean_score, avg(CASE WHEN score = 1 THEN 1 ELSE 0 END) AS one_star_share,
           avg(CASE WHEN trim(coalesce(replyContent, '')) <> '' THEN 1 ELSE 0 END) AS reply_share
    FROM releases GROUP BY numbers
)
SELECT coalesce(array_to_string(numbers, '.'), '-') AS release, reviews, mean_score, one_star_share, reply_share,
       array_to_string(lag(numbers) OVER w, '.') AS previous_release, mean_score - lag(mean_score) OVER w AS score_change
FROM totals WINDOW w AS (PARTITION BY numbers IS NULL ORDER BY numbers)
