r"""Render and parse the chat template. Each turn is rendered as

    ### Assistant: the text</turn>

followed by a newline. Within the text, backslashes are doubled, `###` becomes `##\#` and `</turn>` becomes
`<\/turn>`. This prevents text from being parsed as a turn delimiter, and unescaping restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
END_OF_TURN = "</turn>\n"
# Any other role is percent-encoded and prefixed with an equals sign.
_CAPITALIZED_ROLES = (SYSTEM, USER, ASSISTANT)
_ESCAPE_PATTERN = r"\\|(?<=##)#|(?<=<)/(?=turn>)"


def render_header(role: Column) -> Column:
    """Render the role header that precedes a turn's text."""
    name = F.when(role.isin(*_CAPITALIZED_ROLES), F.initcap(role)).otherwise(
        F.concat(F.lit("="), F.url_encode(role))
    )
    return F.concat(F.lit("### "), name, F.lit(": "))


def render_turn(role: Column, text: Column) -> Column:
    """Render a complete turn. `role` and `text` must be non-null."""
    return F.concat(
        render_header(role),
        F.regexp_replace(text, _ESCAPE_PATTERN, r"\\$0"),
        F.lit(END_OF_TURN),
    )


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `render_turn`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(rendered: Column) -> Column:
    """Parse concatenated rendered turns into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        header, text = (F.split(turn, ": ", 2)[index] for index in range(2))
        role = F.when(
            header.startswith("### ="), F.url_decode(F.substr(header, F.lit(6)))
        )
        return F.struct(
            role.otherwise(F.lower(F.substr(header, F.lit(5)))).alias("role"),
            unescape(text).alias("text"),
        )

    return F.transform(F.array_remove(F.split(rendered, END_OF_TURN), ""), parse_turn)
