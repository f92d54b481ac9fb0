-- Each business's category list trimmed, sorted by code point and joined with ', '.
SELECT business_id, array_to_string(list_sort(list_transform(
            coalesce(
                CASE WHEN regexp_matches(categories, '^\s*\[') THEN TRY_CAST(TRY_CAST(categories AS JSON) AS VARCHAR[]) END,
                string_split(categories, ',')),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))), ', ') AS categories
FROM (SELECT DISTINCT ON (business_id) business_id, categories FROM businesses)
