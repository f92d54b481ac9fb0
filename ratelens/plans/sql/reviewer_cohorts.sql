-- Per (join year, review year): distinct reviewers, rated reviews and mean rating.
WITH u AS (SELECT DISTINCT ON (user_id) user_id, yelping_since FROM users)
SELECT CAST(substr(u.yelping_since, 1, 4) AS INTEGER) AS join_year,
       CAST(substr(r.date, 1, 4) AS INTEGER) AS review_year,
       CAST(count(DISTINCT r.user_id) AS BIGINT) AS reviewers,
       CAST(count(*) AS BIGINT) AS reviews,
       avg(r.stars) AS avg_stars
FROM reviews r JOIN u USING (user_id)
WHERE r.stars IS NOT NULL
  AND regexp_full_match(substr(u.yelping_since, 1, 4), '\d{4}')
  AND regexp_full_match(substr(r.date, 1, 4), '\d{4}')
GROUP BY 1, 2
