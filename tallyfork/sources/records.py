"""Parse the text of CSV exports into typed records, using each file's own header.

Spark's CSV reader binds columns by position, so each distinct header would need its own scan,
planned in advance. Treating the header as data lets one scan read any mix of layouts and lets a
running stream handle schema drift. Malformed records keep their raw text and an error reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.schemas import CSV_HEADERS, TIMESTAMP, ColumnTypes

# Strings that represent null in the exports.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The accepted format for each type. Spark's casts alone would also accept '12:30', 'yes' and '1e3'.
_TYPE_PATTERNS = {
    "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "decimal": "[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)",
    "bigint": "[+-]?[0-9]+",
    "int": "[+-]?[0-9]+",
    "boolean": "(?i:true|false)",
}
# Possessive quantifiers match a field of any length in one pass, without recursion.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"?)?+[^,]*+'
# Matches a blank line or a record, including the line ending. A quote opens quoting only at the start of a field.
_RECORD_PATTERN = rf'(?:[ \t]*+|((?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PREFIX_PATTERN}"?|"|\r(?!\n))*+))(?:\r?\n|\z)'
# Matches a line whose last quoted field has no closing quote.
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:[^"]++|(?<=[^,])"|{_QUOTED_PREFIX_PATTERN}")*+"'
_DAY_FIRST_TIMESTAMP_PATTERN = (
    r"\A([0-9]{2})[.]([0-9]{2})[.]([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
)
_OFFSET_TIMESTAMP_PATTERN = (
    r"\A([0-9-]{10})T([0-9:]{8})(?:Z|([+-](?:[01][0-9]|2[0-3]):[0-5][0-9]))\z"
)
_FILE_COLUMNS = ("file_id", "file_name", "exported_at")
_LINEAGE_COLUMNS = (*_FILE_COLUMNS, "record_no")

EXTRA_FIELDS_ERROR = "surplus fields"
# Columns retained for a malformed record, so it can be reprocessed without its source file.
DIAGNOSTIC_COLUMNS: ColumnTypes = {
    "record": "string",
    "header": "string",
    "bad_columns": "array<string>",
    "problem": "string",
}


def parse_records(
    texts_df: DataFrame, columns: ColumnTypes, other_formats: bool = False
) -> DataFrame:
    """Parse rows of file_id, file_name, exported_at, records_before and CSV text (with header) into typed records.

    Missing columns and trailing fields are null, and unknown columns are ignored. record_no is the record's 1-based
    position in its file. `problem` and the other DIAGNOSTIC_COLUMNS are populated only for malformed records.
    `other_formats` also accepts decimal commas, day-first timestamps, and timestamps with a UTC offset.
    """
    return _cast_fields(
        _split_fields(_split_records(texts_df, columns)), columns, other_formats
    )


def extract_first_record(csv_text: Column) -> Column:
    """Return the first non-blank record, without its line ending."""
    return F.get(_extract_records(csv_text), 0)


def prepend_header(header: Column, csv_text: Column) -> Column:
    """Prepend a header to CSV records. The line endings are chosen so that parsing preserves both exactly."""
    return F.concat(F.lit("\n"), header, F.lit("\r\n"), csv_text)


def is_blank_line(line: Column) -> Column:
    """Return whether a line, which may include its line ending, is blank."""
    return line.rlike(r"\A[ \t]*+(?:\r?\n)?\z")


def ends_within_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field, given whether it starts inside one."""
    from_field_start = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(
        line.contains('"'), from_field_start.rlike(_UNCLOSED_QUOTE_PATTERN)
    ).otherwise(starts_in_quotes)


def extract_header_line(csv_text: Column) -> Column:
    """Return a file's first non-blank line without the BOM or line ending, or an empty string if there is none."""
    return F.regexp_extract(
        csv_text,
        rf"\A{BYTE_ORDER_MARK}*+(?:[ \t]*+(?:\r?\n|\z))*+((?:[^\r\n]++|\r(?!\n))*+)",
        1,
    )


def _split_records(texts_df: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Return one row per record, with the header's field count and the positions of the requested columns."""
    records = _extract_records(F.ltrim("text", F.lit(BYTE_ORDER_MARK)))
    headers_sql = ", ".join(f"'{CSV_HEADERS[name]}'" for name in columns)
    metadata_columns = (
        *_FILE_COLUMNS,
        "records_before",
        "header",
        "width",
        "positions",
    )
    return (
        texts_df.select(*_FILE_COLUMNS, "records_before", records.alias("records"))
        .withColumn(
            "names",
            F.transform(_extract_fields(F.get("records", 0)), _parse_field_value),
        )
        .selectExpr(
            *_FILE_COLUMNS,
            "records_before",
            "get(records, 0) AS header",
            "size(names) AS width",
            f"transform(array({headers_sql}), name -> int(array_position(names, name)) - 1) AS positions",
            "slice(records, 2, size(records)) AS records",
        )
        .selectExpr(*metadata_columns, "posexplode_outer(records) AS (offset, record)")
        .filter("record IS NOT NULL")
        .withColumn("record_no", F.expr("bigint(records_before) + offset + 1"))
    )


def _split_fields(records_df: DataFrame) -> DataFrame:
    """Add each record's field values as `texts` and its structural error, if any, as `flaw`."""
    fields = F.col("fields")
    structural_error = F.when(F.size(fields) > F.col("width"), EXTRA_FIELDS_ERROR).when(
        F.element_at(fields, -1).rlike(rf"\A{_QUOTED_PREFIX_PATTERN}\z"),
        "unclosed quote",
    )
    return records_df.withColumn("fields", _extract_fields(F.col("record"))).select(
        *_LINEAGE_COLUMNS,
        "positions",
        "record",
        "header",
        F.transform(fields, _parse_field_value).alias("texts"),
        structural_error.alias("flaw"),
    )


def _cast_fields(
    fields_df: DataFrame, columns: ColumnTypes, other_formats: bool
) -> DataFrame:
    """Cast the requested fields. `problem` reports the structural error, or else the first failed cast."""
    value_exprs = []
    cast_error_exprs = []
    build_cast = _build_multi_format_cast_sql if other_formats else _build_cast_sql
    for index, (name, kind) in enumerate(columns.items()):
        text = f"get(texts, get(positions, {index}))"
        value_exprs.append(
            f"{text if kind == 'string' else build_cast(text, kind)} AS {name}"
        )
        if kind != "string":
            cast_error_exprs.append(
                f"IF({text} IS NOT NULL AND {name} IS NULL, '{CSV_HEADERS[name]}', NULL)"
            )
    # The generator blocks predicate pushdown of filters on `problem`, which would parse everything again.
    failed_columns_expr = (
        f"explode(array(concat_ws(',', {', '.join(cast_error_exprs)}))) AS unreadable"
    )
    error_expr = "coalesce(flaw, 'unreadable ' || nullif(substring_index(unreadable, ',', 1), ''))"
    diagnostics = {
        "record": "record",
        "header": "header",
        "bad_columns": "array_remove(split(unreadable, ','), '')",
    }
    diagnostic_exprs = (
        f"nvl2({error_expr}, {value}, NULL) AS {name}"
        for name, value in diagnostics.items()
    )
    return (
        fields_df.selectExpr("*", *value_exprs)
        .selectExpr(
            *_LINEAGE_COLUMNS, *columns, "record", "header", "flaw", failed_columns_expr
        )
        .selectExpr(
            *_LINEAGE_COLUMNS, *columns, *diagnostic_exprs, f"{error_expr} AS problem"
        )
    )


def _build_cast_sql(text: str, kind: str) -> str:
    return rf"IF({text} RLIKE r'\A{_TYPE_PATTERNS[kind.partition('(')[0]]}\z', try_cast({text} AS {kind}), NULL)"


def _build_multi_format_cast_sql(text: str, kind: str) -> str:
    if kind.startswith("decimal"):
        return _build_cast_sql(f"replace({text}, ',', '.')", kind)
    if kind != TIMESTAMP:
        return _build_cast_sql(text, kind)
    year_first = (
        f"regexp_replace({text}, r'{_DAY_FIRST_TIMESTAMP_PATTERN}', '$3-$2-$1 $4:00')"
    )
    local_timestamp = _build_cast_sql(
        f"regexp_replace({year_first}, r'{_OFFSET_TIMESTAMP_PATTERN}', '$1 $2')", kind
    )
    utc_offset = f"coalesce(nullif(regexp_extract({text}, r'{_OFFSET_TIMESTAMP_PATTERN}', 3), ''), '00:00')"
    return f"{local_timestamp} - CAST({utc_offset} AS INTERVAL HOUR TO MINUTE)"


def _extract_records(csv_text: Column) -> Column:
    return F.array_remove(F.regexp_extract_all(csv_text, F.lit(_RECORD_PATTERN)), "")


def _extract_fields(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _parse_field_value(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, _nullify_null_token(field, unquoted, '"')).otherwise(
        _nullify_null_token(field, field)
    )


def _nullify_null_token(field: Column, value: Column, quote: str = "") -> Column:
    """Return null if `field` is a null token, otherwise `value`. The length check short-circuits for most fields."""
    tokens = [f"{quote}{token}{quote}" for token in NULL_TOKENS]
    return F.when(
        (F.octet_length(field) > max(map(len, tokens))) | ~field.isin(tokens), value
    )
