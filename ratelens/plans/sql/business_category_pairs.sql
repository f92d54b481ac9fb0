-- One row per business and category piece (split on ',' or ';', trimmed, blanks dropped).
SELECT business_id, unnest(list_filter(
        list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split_regex(categories, '[,;]')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
        lambda x: x IS NOT NULL AND x <> '')) AS category
FROM (SELECT DISTINCT ON (business_id) business_id, categories FROM businesses)
