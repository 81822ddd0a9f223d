"""Normalization of location, brand, status and product labels."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfork.functions.text import (
    is_ascii,
    contains_any_keyword,
    repair_encoding,
    replace_phrases,
    strip,
    title_case,
)
from tallyfork.rules import Rules


def folded_location(name: Column, rules: Rules) -> Column:
    """Normalize a raw location name to the form used for alias lookups."""
    return replace_phrases(strip(name), rules.location_folds)


def first_brand(brands: Column) -> Column:
    """Return the first brand in a comma-separated list."""
    return F.substring_index(brands, ",", 1)


def brand_label(text: Column, rules: Rules) -> Column:
    """Return the keyword brand if the text contains the brand keyword, otherwise the default brand."""
    return F.when(
        contains_any_keyword(text, rules.brand_keyword), rules.keyword_brand
    ).otherwise(rules.default_brand)


def status_label(raw_status: Column, rules: Rules) -> Column:
    """AUTO_FINALIZED as 'Auto Finalized'. The usual codes are looked up, which is much cheaper."""
    label_mapping = ",".join(
        f"{status_code_of(status)}:{status.title()}" for status in rules.status_priority
    )
    mapped_label = F.try_element_at(F.str_to_map(F.lit(label_mapping)), raw_status)
    return F.coalesce(mapped_label, title_case(F.translate(raw_status, "_", " ")))


def status_code(raw_status: Column) -> Column:
    """'Auto Finalized' as AUTO_FINALIZED."""
    return F.replace(F.upper(raw_status), F.lit(" "), F.lit("_"))


def status_code_of(label: str) -> str:
    """Convert a status label from the rules to the code used in platform exports."""
    return label.upper().replace(" ", "_")


def is_lost_status(raw_status: Column, rules: Rules) -> Column:
    """Check whether a status, known or unknown, contains a cancellation or failure keyword; null for null input."""
    return contains_any_keyword(raw_status, *rules.lost_keywords)


def status_rank(status: Column, rules: Rules) -> Column:
    """Rank a status by priority, with 1 the highest. Null and unknown statuses share the last rank."""
    position = F.array_position(F.lit(list(rules.status_priority)), status)
    return F.coalesce(
        F.nullifzero(position), F.lit(len(rules.status_priority) + 1)
    ).cast("int")


def booked_status(status: Column, rules: Rules) -> Column:
    """Return the status to book an order under. Unknown statuses become null unless `keep_unknown_status` is set."""
    return (
        status
        if rules.keep_unknown_status
        else F.when(status.isin(*rules.status_priority), status)
    )


def product_codes(raw: Column) -> Column:
    """Trim a product code or delimited list of codes and repair its encoding. Null becomes an empty string."""
    stripped = strip(raw)
    return F.coalesce(
        F.when(is_ascii(raw), stripped).otherwise(repair_encoding(stripped)), F.lit("")
    )


def product_names(raw: Column, rules: Rules) -> Column:
    """Clean a product name or delimited list of names like `product_codes`, then apply the phrase rewrites."""
    return replace_phrases(product_codes(raw), rules.phrase_rewrites)


def has_code_prefix(code: Column, rules: Rules) -> Column:
    """Check whether the text starts with a product or modifier code prefix."""
    return reduce(or_, (code.startswith(prefix) for prefix in rules.code_prefixes))


def code_or_missing_marker(code: Column, rules: Rules) -> Column:
    """Return the code if it has a known prefix, otherwise the missing-code marker."""
    return F.when(has_code_prefix(code, rules), code).otherwise(rules.missing_code)


def standardize_terms(name: Column, rules: Rules) -> Column:
    """Replace each known term in a product name with its canonical spelling."""
    for pattern, spelling in rules.term_spellings:
        name = F.regexp_replace(name, pattern, spelling)
    return name
