SELECT
    feed,
    file_name,
    count(*) FILTER (is_readable) AS loaded_rows,
    count(*) FILTER (NOT is_readable) AS rejected_rows,
    coalesce(sum(try_cast(value['SubTotal'] AS DECIMAL(18, 2))) FILTER (is_readable), 0)::DOUBLE AS sub_total
FROM export_records
GROUP BY feed, file_name
