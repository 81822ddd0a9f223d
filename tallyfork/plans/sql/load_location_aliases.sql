SELECT
    location_name,
    min(cleaned_name) AS cleaned_name,
    count(*) AS entry_count,
    count(DISTINCT cleaned_name) > 1 AS is_conflicting,
    regexp_matches(location_name, '[öü]|^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]$') AS is_unreachable
FROM (SELECT nullif(regexp_replace(COLUMNS(*), '[^\x00-\xFF]', '?', 'g'), '') FROM location_aliases)
WHERE location_name IS NOT NULL
GROUP BY location_name
