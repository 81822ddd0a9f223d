"""String helpers for trimming, case conversion, phrase replacement and encoding repair."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfork.rules import Rewrites

# The code points with Unicode's White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
NON_LATIN_1_PATTERN = r"[^\x00-\xFF]"


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. Spark's default trim removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or whitespace-only; null for null input."""
    return strip(text) == ""


def replace_phrases(text: Column, rewrites: Rewrites) -> Column:
    """Replace literal phrases, case-sensitively. Each rewrite is applied to the output of the previous one."""
    for phrase, replacement in rewrites:
        text = F.replace(text, F.lit(phrase), F.lit(replacement))
    return text


def substring_after(text: Column, separator: str) -> Column:
    """Return the substring after the first separator; null if the separator is not found."""
    position = F.instr(text, separator)
    return F.when(position > 0, F.substr(text, position + len(separator)))


def contains_any_keyword(text: Column, *keywords: str) -> Column:
    """Check whether the text contains any of the keywords, ignoring case."""
    return text.rlike("(?iu)" + "|".join(map(re.escape, keywords)))


def title_case(text: Column) -> Column:
    """Capitalize each run of letters and lowercase the rest of it ('Re-Routed').

    Spark's initcap only starts a word after a space, so a temporary space is inserted after each non-letter.
    """
    spaced = F.regexp_replace(text, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def repair_encoding(text: Column) -> Column:
    """Fix mojibake from UTF-8 decoded as Latin-1 ('KÃ¤se' becomes 'Käse'), dropping invalid bytes.

    Accented characters that were already correct are also dropped ('Käse' becomes 'Kse'). This is
    intentional, because the catalog is keyed by names in that form.
    """
    latin1_bytes = F.encode(
        F.regexp_replace(text, NON_LATIN_1_PATTERN, ""), "ISO-8859-1"
    )
    return F.replace(
        F.make_valid_utf8(latin1_bytes.cast("string")),
        F.lit("\N{REPLACEMENT CHARACTER}"),
    )


def is_ascii(text: Column) -> Column:
    """Check whether every character is a single byte, in which case no encoding repair is needed."""
    return F.octet_length(text) == F.length(text)
