SELECT
    parent.product_plu,
    modifier.product_name AS modifier_name,
    count(DISTINCT (parent.primary_key, parent.line_pos)) AS attached_lines,
    product_lines,
    attached_lines / product_lines AS attach_rate
FROM (SELECT * FROM basket_lines WHERE product_plu LIKE 'M-%' AND product_name IS NOT NULL) modifier
ASOF JOIN (
    SELECT *, count(*) OVER (PARTITION BY product_plu) AS product_lines
    FROM basket_lines
    WHERE product_plu NOT LIKE 'M-%'
) parent ON modifier.primary_key = parent.primary_key AND modifier.line_pos > parent.line_pos
WHERE parent.product_plu <> 'Missing'
GROUP BY parent.product_plu, modifier_name, product_lines
