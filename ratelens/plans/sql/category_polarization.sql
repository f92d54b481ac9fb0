-- Per category: rated reviews (once per distinct piece of the business) and 1/5-star shares.
WITH b AS (
    SELECT business_id, unnest(list_distinct(list_filter(
        list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split_regex(categories, '[,;]')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
        lambda x: x IS NOT NULL AND x <> ''))) AS category
    FROM (SELECT DISTINCT ON (business_id) business_id, categories FROM businesses)
)
SELECT b.category,
       CAST(count(*) AS BIGINT) AS reviews,
       count(*) FILTER (WHERE floor(rv.stars) = 1) / count(*) AS one_star_share,
       count(*) FILTER (WHERE floor(rv.stars) = 5) / count(*) AS five_star_share,
       count(*) FILTER (WHERE floor(rv.stars) IN (1, 5)) / count(*) AS polar_share
FROM reviews rv JOIN b USING (business_id)
WHERE rv.stars IS NOT NULL
GROUP BY b.category
