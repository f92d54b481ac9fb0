-- Mean review score by calendar years between the author's join year and the review year.
WITH u AS (SELECT DISTINCT ON (user_id) user_id, yelping_since FROM users),
s AS (
    SELECT CAST(substr(r.date, 1, 4) AS INTEGER) - CAST(substr(u.yelping_since, 1, 4) AS INTEGER) AS years_active,
           coalesce(
        len(list_filter(string_split_regex(lower(text), '[^a-z0-9_]+'), lambda t: t IN ('good', 'great', 'excellent', 'amazing', 'love')))
      - len(list_filter(string_split_regex(lower(text), '[^a-z0-9_]+'), lambda t: t IN ('bad', 'terrible', 'awful', 'worst', 'hate'))), 0) AS score
    FROM reviews r JOIN u USING (user_id)
    WHERE regexp_full_match(substr(r.date, 1, 4), '\d{4}') AND regexp_full_match(substr(u.yelping_since, 1, 4), '\d{4}')
)
SELECT CAST(years_active AS INTEGER) AS years_active, CAST(count(*) AS BIGINT) AS reviews, avg(score) AS avg_sentiment
FROM s WHERE years_active >= 0 GROUP BY years_active
