-- Word-list score of each distinct review.
SELECT review_id, business_id, CAST(coalesce(
        len(list_filter(string_split_regex(lower(text), '[^a-z0-9_]+'), lambda t: t IN ('good', 'great', 'excellent', 'amazing', 'love')))
      - len(list_filter(string_split_regex(lower(text), '[^a-z0-9_]+'), lambda t: t IN ('bad', 'terrible', 'awful', 'worst', 'hate'))), 0) AS BIGINT) AS sentiment
FROM (SELECT DISTINCT ON (review_id) review_id, business_id, text FROM reviews)
