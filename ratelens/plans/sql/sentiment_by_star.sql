-- Per whole-star level 1..5: reviews, mean score and share of positive scores.
WITH s AS (
    SELECT CAST(floor(stars) AS INTEGER) AS stars_level, coalesce(
        len(list_filter(string_split_regex(lower(text), '[^a-z0-9_]+'), lambda t: t IN ('good', 'great', 'excellent', 'amazing', 'love')))
      - len(list_filter(string_split_regex(lower(text), '[^a-z0-9_]+'), lambda t: t IN ('bad', 'terrible', 'awful', 'worst', 'hate'))), 0) AS score
    FROM reviews WHERE stars IS NOT NULL
)
SELECT stars_level, CAST(count(*) AS BIGINT) AS reviews, avg(score) AS avg_sentiment,
       count(*) FILTER (WHERE score > 0) / count(*) AS positive_share
FROM s WHERE stars_level BETWEEN 1 AND 5 GROUP BY stars_level
