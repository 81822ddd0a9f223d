-- The uploads that belong to a feed by their folder and name.
SELECT
    file_id,
    file_name,
    uploaded_at,
    CASE folder WHEN 'Order Details' THEN 'orders' ELSE 'items' END AS feed,
    ltrim(csv_text, chr(65279)) AS csv_text
FROM export_files
WHERE (folder = 'Order Details' AND file_name LIKE '%Orders%.csv')
    OR (folder = 'Order Level Pricing' AND file_name LIKE '%Order Level Pricing%.csv')
