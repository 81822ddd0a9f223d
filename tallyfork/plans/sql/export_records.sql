-- Every record of the chosen files as a map from header to text, and the headers of the fields that
-- can't be read. A surplus field has no header.
WITH lines AS (
    SELECT file_id, file_name, feed, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (
        SELECT *, list_filter(
            regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\n])+'), lambda line: trim(line, e' \t\r') <> ''
        ) AS found
        FROM chosen_exports
    )
),
fields AS (
    SELECT * EXCLUDE (field), IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text
    FROM (
        SELECT * EXCLUDE (found), unnest(found) AS field, generate_subscripts(found, 1) AS field_no
        FROM (SELECT *, regexp_extract_all(',' || rtrim(line, e'\r'), ',((?:"[^"]*"|[^,"])*)', 1) AS found FROM lines)
    )
),
named AS (
    SELECT
        f.* EXCLUDE (text),
        h.text AS header,
        IF(f.text IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, f.text) AS text
    FROM fields f
    LEFT JOIN (SELECT * FROM fields WHERE line_no = 1) h USING (file_id, field_no)
    WHERE f.line_no > 1
)
SELECT
    feed,
    file_id,
    file_name,
    line_no - 1 AS record_no,
    rtrim(line, e'\r') AS record,
    map_from_entries(list((header, text)) FILTER (header IS NOT NULL)) AS value,
    list(header) FILTER (NOT CASE
        WHEN header IS NULL THEN false
        WHEN text IS NULL THEN true
        WHEN header IN ('CreatedTimeUTC', 'PickupTimeUTC') OR (feed = 'orders' AND header = 'ScheduledTimeUTC')
            THEN strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM text
        WHEN header = 'SubTotal'
            OR (feed = 'items' AND header IN ('ItemPrice', 'ItemQuantities'))
            OR (feed = 'orders'
                AND header IN ('DeliveryCost', 'DiscountTotal', 'Tip', 'DriverTip', 'ServiceCharge', 'PaymentAmount'))
            THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)') AND try_cast(text AS DECIMAL(18, 2)) IS NOT NULL
        WHEN feed = 'orders'
            AND header IN (
                'ReceiptID', 'CustomerAuthenticatedUserId', 'PreparationTimeInMinutes', 'DeliveryTimeInMinutes'
            )
            THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN feed = 'orders' AND header = 'IsTestOrder' THEN lower(text) IN ('true', 'false')
        ELSE true
    END) AS unreadable,
    unreadable IS NULL AS is_readable
FROM named
GROUP BY feed, file_id, file_name, line_no, line
