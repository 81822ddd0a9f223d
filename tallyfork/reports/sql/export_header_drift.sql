WITH layouts AS (
    SELECT
        feed,
        list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: trim(line, e' \t') <> '')[1] AS header,
        count(*) AS file_count,
        min(uploaded_at) AS first_uploaded_at,
        max(uploaded_at) AS last_uploaded_at
    FROM chosen_exports
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        string_split(header, ',') AS own,
        first_value(own) OVER (PARTITION BY feed ORDER BY file_count DESC, header) AS usual
    FROM layouts
    WHERE header IS NOT NULL
)
SELECT
    * EXCLUDE (own, usual),
    [name FOR name IN usual IF name NOT IN own].list_distinct().list_sort().array_to_string(',') AS missing_columns,
    [name FOR name IN own IF name NOT IN usual].list_distinct().list_sort().array_to_string(',') AS added_columns,
    [name FOR name, place IN own IF name IN usual AND place = list_position(own, name)]
        <> [name FOR name, place IN usual IF name IN own AND place = list_position(usual, name)] AS is_reordered
FROM compared
