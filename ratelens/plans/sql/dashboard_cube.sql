-- Review figures per city, category and year; null means all.
WITH b AS (
    SELECT DISTINCT ON (business_id) business_id, coalesce(city, 'Unknown') AS city, list_distinct(list_filter(
        list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split_regex(categories, '[,;]')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
        lambda x: x IS NOT NULL AND x <> '')) AS pieces
    FROM businesses
),
r AS (
    SELECT DISTINCT ON (review_id) review_id, city, user_id, stars, pieces,
           CASE WHEN length(date) >= 4 THEN left(date, 4) ELSE '' END AS year
    FROM reviews JOIN b USING (business_id)
),
single AS (SELECT * EXCLUDE pieces, unnest(CASE WHEN len(pieces) > 0 THEN pieces ELSE ['unknown'] END) AS category FROM r)
SELECT city, category, year, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, avg(stars) AS avg_stars
FROM single
GROUP BY GROUPING SETS ((city, category, year), (city, category), (category, year), (category))
UNION ALL
SELECT city, NULL, year, count(*), count(DISTINCT user_id), avg(stars)
FROM r
GROUP BY GROUPING SETS ((city, year), (city), (year), ())
HAVING count(*) > 0
