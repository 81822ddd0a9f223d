SELECT * FROM location_aliases
UNION ALL
SELECT folded_name, suggested_location FROM suggest_location_aliases WHERE suggested_location IS NOT NULL
