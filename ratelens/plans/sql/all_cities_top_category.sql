-- Every city of the businesses with its best-rated categories, nulls where there is none.
WITH b AS (
    SELECT business_id, coalesce(city, 'Unknown') AS city, unnest(list_filter(
        list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split_regex(categories, '[,;]')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
        lambda x: x IS NOT NULL AND x <> '')) AS category
    FROM (SELECT DISTINCT ON (business_id) business_id, city, categories FROM businesses)
),
r AS (
    SELECT b.city, b.category, rv.stars AS rating
    FROM reviews rv JOIN b USING (business_id)
    WHERE rv.stars IS NOT NULL
),
ratings AS (
    SELECT city, category, sum(rating) / count(*) AS avg_rating, CAST(count(*) AS BIGINT) AS review_count
    FROM r GROUP BY city, category
),
winners AS (
    SELECT city, category, avg_rating, review_count
    FROM ratings
    QUALIFY avg_rating = max(avg_rating) OVER (PARTITION BY city)
)
SELECT city, category, avg_rating, review_count
FROM (SELECT DISTINCT coalesce(city, 'Unknown') AS city FROM businesses) LEFT JOIN winners USING (city)
