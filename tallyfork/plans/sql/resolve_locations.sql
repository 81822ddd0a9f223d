SELECT location_name, order_placed_date, alias_name, location, count(*) AS row_count
FROM all_order_rows
GROUP BY ALL
