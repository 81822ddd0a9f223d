SELECT
    file_name,
    value['OrderID'] AS order_id,
    try_cast(value['CreatedTimeUTC'] AS TIMESTAMP) AS created_time_utc,
    try_cast(value['PickupTimeUTC'] AS TIMESTAMP) AS pickup_time_utc,
    value['Location'] AS location_name,
    value['LocationID'] AS location_id,
    value['Channel'] AS channel,
    value['Status'] AS order_status,
    try_cast(value['SubTotal'] AS DECIMAL(18, 2)) AS sub_total,
    value['Brands'] AS brands,
    value['ProductPLUs'] AS product_plus,
    value['ProductNames'] AS product_names,
    try_cast(value['ItemPrice'] AS DECIMAL(18, 2)) AS item_price,
    try_cast(value['ItemQuantities'] AS DECIMAL(12, 3)) AS item_quantities
FROM export_records
WHERE feed = 'items' AND is_readable
