-- Per category and review year: rated reviews, mean rating and change from the year before.
WITH pieces AS (
    SELECT business_id, unnest(list_filter(
        list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split_regex(categories, '[,;]')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
        lambda x: x IS NOT NULL AND x <> '')) AS category
    FROM (SELECT DISTINCT ON (business_id) business_id, categories FROM businesses)
),
means AS (
    SELECT category, CAST(substr(date, 1, 4) AS INTEGER) AS year, count(*) AS review_count, avg(stars) AS avg_stars
    FROM reviews JOIN pieces USING (business_id)
    WHERE stars IS NOT NULL AND regexp_matches(date, '^[0-9]{4}')
    GROUP BY ALL
)
SELECT m.category, m.year, m.review_count, m.avg_stars, m.avg_stars - b.avg_stars AS change
FROM means m LEFT JOIN means b ON b.category = m.category AND b.year = m.year - 1
