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
    value['Type'] AS order_type,
    value['Payment'] AS payment,
    try_cast(value['DeliveryCost'] AS DECIMAL(18, 2)) AS delivery_cost,
    try_cast(value['DiscountTotal'] AS DECIMAL(18, 2)) AS discount_total,
    try_cast(value['Tip'] AS DECIMAL(18, 2)) AS tip,
    try_cast(value['DriverTip'] AS DECIMAL(18, 2)) AS driver_tip,
    try_cast(value['IsTestOrder'] AS BOOLEAN) AS is_test_order,
    try_cast(value['ReceiptID'] AS BIGINT) AS receipt_id,
    try_cast(value['CustomerAuthenticatedUserId'] AS BIGINT) AS customer_id,
    try_cast(value['ScheduledTimeUTC'] AS TIMESTAMP) AS scheduled_time_utc,
    try_cast(value['PreparationTimeInMinutes'] AS INTEGER) AS preparation_time_in_minutes,
    try_cast(value['DeliveryTimeInMinutes'] AS INTEGER) AS delivery_time_in_minutes,
    try_cast(value['ServiceCharge'] AS DECIMAL(18, 2)) AS service_charge,
    try_cast(value['PaymentAmount'] AS DECIMAL(18, 2)) AS payment_amount,
    value['Voucher'] AS voucher,
    value['Note'] AS note,
    value['FailureMessage'] AS failure_message
FROM export_records
WHERE feed = 'orders' AND is_readable
