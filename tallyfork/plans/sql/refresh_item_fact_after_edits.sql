WITH item_catalog AS (SELECT * FROM apply_catalog_edits),
old AS (SELECT * FROM exact_item_fact),
new AS {exact_item_fact}
SELECT
    primary_key,
    count(*) FILTER (is_old) AS old_rows,
    count(*) FILTER (NOT is_old) AS new_rows,
    coalesce(sum(total_item_cost) FILTER (is_old), 0)::DOUBLE AS old_revenue,
    coalesce(sum(total_item_cost) FILTER (NOT is_old), 0)::DOUBLE AS new_revenue
FROM (SELECT *, true AS is_old FROM old UNION ALL SELECT *, false FROM new)
SEMI JOIN ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old)) USING (primary_key)
GROUP BY primary_key
