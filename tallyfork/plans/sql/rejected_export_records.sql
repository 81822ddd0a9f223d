SELECT
    feed,
    file_name,
    IF(list_count(unreadable) < len(unreadable), 'surplus fields', 'unreadable ' || [
        header
        FOR header IN [
            'CreatedTimeUTC', 'PickupTimeUTC', 'SubTotal', 'DeliveryCost', 'DiscountTotal', 'Tip', 'DriverTip',
            'IsTestOrder', 'ReceiptID', 'CustomerAuthenticatedUserId', 'ScheduledTimeUTC', 'PreparationTimeInMinutes',
            'DeliveryTimeInMinutes', 'ServiceCharge', 'PaymentAmount', 'ItemPrice', 'ItemQuantities'
        ]
        IF list_contains(unreadable, header)
    ][1]) AS problem,
    count(*) AS record_count,
    min(record) AS example_record
FROM export_records
WHERE NOT is_readable
GROUP BY ALL
