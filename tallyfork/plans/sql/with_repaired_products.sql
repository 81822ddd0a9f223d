-- Adds product_plu and product_name to the table `typed_rows`.
SELECT
    * EXCLUDE (repaired),
    repaired[1] AS product_plu,
    repaired[2]
        .replace('Stck', 'Stack')
        .replace('Kse', 'Cheese')
        .replace('HOT HOT HOT', 'Hot')
        .replace(' Hot Hot Hot', 'Hot')
        .replace('Mayonnaise, 17ml', 'Mayonnaise 17ml')
        .replace('Mayo, 50ml', 'Mayo 50ml')
        .replace('Sauce, 50ml', 'Sauce 50ml')
        .replace('Cola 0,5l', 'Cola 0.5l')
        .replace('Salsa, 30ml', 'Salsa 30ml')
        .replace('Italien,', 'Italien') AS product_name
FROM (
    SELECT *, [
        [printf('%02x', unicode(letter)) FOR letter IN regexp_extract_all(stripped, '[\x00-\xFF]')]
            .array_to_string('').unhex().decode('ignore').replace(chr(65533), '')
        FOR stripped IN [
            regexp_replace(coalesce(text, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            FOR text IN [product_plus, product_names]
        ]
    ] AS repaired
    FROM typed_rows
)
