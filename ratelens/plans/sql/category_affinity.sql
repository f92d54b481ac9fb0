-- Pairs of categories with common customers, and how much more often than by chance.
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
known AS (SELECT DISTINCT user_id, category FROM reviews JOIN pieces USING (business_id) WHERE user_id <> ''),
single AS (SELECT category, count(*) AS customers FROM known GROUP BY category),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared_customers
    FROM known a JOIN known b ON a.user_id = b.user_id AND a.category < b.category
    GROUP BY ALL
)
SELECT category_a, category_b, shared_customers, a.customers AS customers_a, b.customers AS customers_b,
       shared_customers * (SELECT count(DISTINCT user_id) FROM known) / CAST(a.customers * b.customers AS DOUBLE) AS lift
FROM pairs JOIN single a ON a.category = category_a JOIN single b ON b.category = category_b
