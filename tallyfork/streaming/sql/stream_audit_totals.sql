SELECT *
FROM audit_order_totals
JOIN (SELECT primary_key, count(*) AS item_rows FROM clean_items GROUP BY primary_key) USING (primary_key)
WHERE aov_check <> 'OK'
