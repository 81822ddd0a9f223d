-- The item fact under the catalog as it stands after all edits.
WITH item_catalog AS (SELECT * FROM apply_catalog_edits)
SELECT * FROM {item_fact}
