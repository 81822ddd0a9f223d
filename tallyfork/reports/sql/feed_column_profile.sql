SELECT
    feed,
    export_month,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (regexp_full_match(text, '[\pZ\t-\r\x85]*')) AS blank_count,
    count(DISTINCT text) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR, date_trunc('month', exported_at)::DATE AS export_month FROM both_feeds)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    order_id, created_time_utc, pickup_time_utc, location_name, channel, order_status, sub_total, brands,
    product_plus, product_names
))
GROUP BY ALL
