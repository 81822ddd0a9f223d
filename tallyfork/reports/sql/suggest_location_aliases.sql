WITH known AS (SELECT * FROM location_aliases WHERE location_name IS NOT NULL AND cleaned_name IS NOT NULL),
spellings AS (
    SELECT
        translate(regexp_replace(location_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'öü', 'ou')
            AS folded_name,
        count(*) AS row_count
    FROM order_feed
    WHERE location_name IS NOT NULL
    GROUP BY ALL
),
-- levenshtein() counts bytes, so each pair's letters outside ASCII first become control characters.
distances AS (
    SELECT
        folded_name, location_name, cleaned_name,
        array_to_string(list_distinct(regexp_extract_all(lower(folded_name || location_name), '[^ -~]')), '') AS wide,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 32)], '') AS narrow,
        levenshtein(translate(lower(folded_name), wide, narrow), translate(lower(location_name), wide, narrow)) AS edits
    FROM spellings
    JOIN known ON abs(length(folded_name) - length(location_name)) <= 4
)
SELECT
    folded_name, row_count,
    location_name AS nearest_alias,
    cleaned_name AS suggested_location,
    edits::INTEGER AS edit_distance
FROM spellings
LEFT JOIN (SELECT * FROM distances WHERE edits <= 4) USING (folded_name)
WHERE folded_name NOT IN (SELECT location_name FROM known)
QUALIFY row_number() OVER (PARTITION BY folded_name ORDER BY edits, location_name, cleaned_name) = 1
