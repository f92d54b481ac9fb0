-- Every open business's five nearest open rivals that share a category, by comparing all of them.
WITH b AS (
    SELECT DISTINCT ON (business_id) business_id, radians(latitude) AS lat, radians(longitude) AS lon, categories
    FROM businesses
    WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pieces AS (
    SELECT DISTINCT business_id, lat, lon, unnest(list_filter(
        list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split_regex(categories, '[,;]')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
        lambda x: x IS NOT NULL AND x <> '')) AS category
    FROM b
),
pairs AS (
    SELECT DISTINCT p.business_id, q.business_id AS competitor_id,
           2 * 6371 * asin(least(1, sqrt(sin((q.lat - p.lat) / 2) ** 2 + cos(p.lat) * cos(q.lat) * sin((q.lon - p.lon) / 2) ** 2))) AS distance_km
    FROM pieces p JOIN pieces q ON p.category = q.category AND p.business_id <> q.business_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, competitor_id) AS rank FROM pairs
    QUALIFY rank <= 5
),
ratings AS (SELECT business_id AS competitor_id, count(*) AS rated_reviews, avg(stars) AS avg_stars FROM reviews WHERE stars IS NOT NULL GROUP BY 1)
SELECT business_id, rank, competitor_id, distance_km, coalesce(rated_reviews, 0) AS rated_reviews, avg_stars
FROM ranked LEFT JOIN ratings USING (competitor_id)
