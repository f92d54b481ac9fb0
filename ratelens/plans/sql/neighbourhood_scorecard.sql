-- Per square of a hundredth of a degree: businesses, reviews, rating, visits and best category.
WITH b AS (
    SELECT business_id, CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
           is_open, categories
    FROM (SELECT DISTINCT ON (business_id) * FROM businesses)
    WHERE isfinite(latitude) AND isfinite(longitude)
),
r AS (SELECT lat_cell, lon_cell, business_id, stars FROM reviews JOIN b USING (business_id) WHERE stars IS NOT NULL),
v AS (
    SELECT lat_cell, lon_cell,
           sum(len(list_filter(string_split(date, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g') <> ''))) AS visits
    FROM checkins JOIN b USING (business_id) GROUP BY ALL
),
pieces AS (SELECT business_id, unnest(list_filter(
        list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split_regex(categories, '[,;]')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
        lambda x: x IS NOT NULL AND x <> '')) AS category FROM b),
best AS (
    SELECT lat_cell, lon_cell, category AS top_category
    FROM (SELECT lat_cell, lon_cell, category, sum(stars) / count(*) AS mean FROM r JOIN pieces USING (business_id) GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY mean DESC, category) = 1
)
SELECT lat_cell, lon_cell, businesses, open_businesses, CAST(coalesce(reviews, 0) AS BIGINT) AS reviews, avg_stars,
       CAST(coalesce(visits, 0) AS BIGINT) AS visits, top_category
FROM (SELECT lat_cell, lon_cell, count(*) AS businesses, count(*) FILTER (WHERE is_open = 1) AS open_businesses FROM b GROUP BY ALL)
LEFT JOIN (SELECT lat_cell, lon_cell, count(*) AS reviews, avg(stars) AS avg_stars FROM r GROUP BY ALL) USING (lat_cell, lon_cell)
LEFT JOIN v USING (lat_cell, lon_cell)
LEFT JOIN best USING (lat_cell, lon_cell)
