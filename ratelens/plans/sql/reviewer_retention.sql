-- Per (join year, review year): active reviewers, those reviewing again next year, and the share.
WITH active AS (
    SELECT DISTINCT user_id, CAST(substr(date, 1, 4) AS INTEGER) AS year
    FROM reviews
    WHERE user_id IS NOT NULL AND regexp_full_match(substr(date, 1, 4), '\d{4}')
),
u AS (
    SELECT user_id, CAST(substr(yelping_since, 1, 4) AS INTEGER) AS join_year
    FROM (SELECT DISTINCT ON (user_id) user_id, yelping_since FROM users)
    WHERE regexp_full_match(substr(yelping_since, 1, 4), '\d{4}')
)
SELECT u.join_year, a.year AS review_year,
       CAST(count(*) AS BIGINT) AS active_reviewers,
       CAST(count(n.user_id) AS BIGINT) AS returning_reviewers,
       CASE WHEN a.year < (SELECT max(year) FROM active) THEN count(n.user_id) / count(*) END AS retention_rate
FROM active a
JOIN u USING (user_id)
LEFT JOIN active n ON n.user_id = a.user_id AND n.year = a.year + 1
GROUP BY 1, 2
