-- As city_category_ratings, with categories split on ';' only.
WITH b AS (
    SELECT business_id, coalesce(city, 'Unknown') AS city, unnest(list_filter(
        list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split(categories, ';')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
        lambda x: x IS NOT NULL AND x <> '')) AS category
    FROM (SELECT DISTINCT ON (business_id) business_id, city, categories FROM businesses)
),
r AS (
    SELECT b.city, b.category, rv.stars AS rating
    FROM reviews rv JOIN b USING (business_id)
    WHERE rv.stars IS NOT NULL
)
SELECT city, category, avg(rating) AS avg_rating, CAST(count(*) AS BIGINT) AS review_count
FROM r GROUP BY city, category
