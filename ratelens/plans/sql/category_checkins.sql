-- Per category: listing businesses, their non-blank check-in visits and visits per business.
WITH b AS (
    SELECT business_id, unnest(list_distinct(list_filter(
        list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split_regex(categories, '[,;]')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
        lambda x: x IS NOT NULL AND x <> ''))) AS category
    FROM (SELECT DISTINCT ON (business_id) business_id, categories FROM businesses)
),
v AS (
    SELECT business_id,
           sum(coalesce(len(list_filter(string_split(date, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g') <> '')), 0)) AS visits
    FROM checkins GROUP BY business_id
)
SELECT b.category,
       CAST(count(*) AS BIGINT) AS businesses,
       CAST(coalesce(sum(v.visits), 0) AS BIGINT) AS visits,
       coalesce(sum(v.visits), 0) / count(*) AS visits_per_business
FROM b LEFT JOIN v USING (business_id)
GROUP BY b.category
