-- Per category, the ten words found in the most reviews beyond what all categories together suggest.
WITH pieces AS (
    SELECT DISTINCT business_id, unnest(list_filter(
        list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split_regex(categories, '[,;]')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
        lambda x: x IS NOT NULL AND x <> '')) AS category
    FROM businesses
),
r AS (
    SELECT DISTINCT ON (review_id) review_id, business_id, list_distinct(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS words
    FROM reviews
),
used AS (SELECT * FROM r WHERE len(words) > 0 AND business_id IN (SELECT business_id FROM pieces)),
by_word AS (SELECT word, count(*) AS w FROM (SELECT unnest(words) AS word FROM used) GROUP BY word),
sizes AS (SELECT category, count(*) AS c FROM used JOIN pieces USING (business_id) GROUP BY category),
uses AS (
    SELECT category, word, count(*) AS reviews_with
    FROM (SELECT business_id, unnest(words) AS word FROM used) JOIN pieces USING (business_id)
    GROUP BY ALL
),
scored AS (
    SELECT *, reviews_with::HUGEINT * (SELECT count(*) FROM used) - c::HUGEINT * w AS surplus
    FROM uses JOIN by_word USING (word) JOIN sizes USING (category)
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY surplus DESC, word) AS rank, word, reviews_with,
       surplus::DOUBLE / (SELECT count(*) FROM used) AS excess
FROM scored WHERE surplus > 0
QUALIFY rank <= 10
