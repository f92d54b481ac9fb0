-- The twenty category combinations with the highest total sentiment.
WITH b AS (SELECT DISTINCT ON (business_id) business_id, categories FROM businesses),
r AS (
    SELECT coalesce(business_id, 'unknown') AS business_id, sum(coalesce(
        len(list_filter(string_split_regex(lower(text), '[^a-z0-9_]+'), lambda t: t IN ('good', 'great', 'excellent', 'amazing', 'love')))
      - len(list_filter(string_split_regex(lower(text), '[^a-z0-9_]+'), lambda t: t IN ('bad', 'terrible', 'awful', 'worst', 'hate'))), 0)) AS s
    FROM reviews GROUP BY 1
),
bs AS (
    SELECT coalesce(b.business_id, r.business_id) AS business_id,
           coalesce(b.categories, 'unknown') AS categories,
           CAST(coalesce(r.s, 0) AS BIGINT) AS sentiment
    FROM b FULL OUTER JOIN r ON b.business_id = r.business_id
),
cs AS (
    SELECT array_to_string(list_sort(list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split(categories, ',')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))), ', ') AS categories, CAST(sum(sentiment) AS BIGINT) AS total_sentiment
    FROM bs GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_sentiment DESC, categories ASC) AS INTEGER) AS rank, categories, total_sentiment
FROM cs ORDER BY total_sentiment DESC, categories ASC LIMIT 20
