"""Reading snapshot messages and key-value records as typed fields.

Each message is parsed once with ``from_json`` into a struct of text
fields.  The fields whose JSON type matters (a snapshot's ``id``, a stored
record's values) are read as VARIANT instead, so a JSON string and a JSON
number with the same text can be told apart, as strict validation needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level keys of a snapshot message, in schema order.
SNAPSHOT_FIELDS = (
    "id", "time", "title", "score",
    "awaiting", "watching", "seen",
    "short_comment_count", "comment_count", "comment_reply_count",
    "comment_usefulness_count", "comment_share_count", "comment_collect_count",
    "short_comment_like_count",
)

# Weights of the nine engagement counters in the raw heat score.
HEAT_WEIGHTS = {
    "awaiting": 1,
    "watching": 2,
    "seen": 3,
    "short_comment_count": 4,
    "comment_count": 4,
    "comment_reply_count": 3,
    "comment_usefulness_count": 1,
    "comment_share_count": 2,
    "comment_collect_count": 3,
}
COUNTERS = tuple(HEAT_WEIGHTS)

# Characters JSON allows around a value.
JSON_BLANKS = " \t\n\r"

INT_TEXT = r"^[+-]?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def snapshot_schema(variant_fields: tuple[str, ...] = ("id",)) -> str:
    """DDL of the parse target: every snapshot field as text, except the
    fields whose JSON type matters, which stay VARIANT."""
    return ", ".join(f"{f} {'variant' if f in variant_fields else 'string'}" for f in SNAPSHOT_FIELDS)


def parse_object(text: Column, schema: str) -> Column:
    """An array with one struct, null unless ``text`` is exactly one JSON object.

    The text is parsed as the first of two elements of a JSON array; the second one holds
    the text's hash. A parser for one value would stop at the object's end, and one for an
    array at the first ``]``. Here whatever follows the object fails the parse, adds an
    element or cuts the second one off. Explode the array to keep the parse in one place,
    and select the fields of ``schema``, since ``_end`` is one too.
    """
    mark = F.xxhash64(text).cast("string")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"'), mark, F.lit('"}]')),
                           f"array<struct<{schema}, _end string>>",
                           {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    opens = F.btrim(text, F.lit(JSON_BLANKS)).startswith("{")
    return F.transform(F.array(elements), lambda e: F.when(
        opens & (F.size(e) == 2) & (F.get(e, F.lit(1))["_end"] == mark), F.get(e, F.lit(0))))


def number_text(text: Column, key: str, value: Column) -> Column:
    """The number under ``key`` as it is spelled in the JSON ``text``; ``value`` is the parsed number."""
    spelled = F.regexp_extract_all(text, F.lit(f'"{key}"[ \\t\\n\\r]*:[ \\t\\n\\r]*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    return F.coalesce(F.element_at(F.filter(spelled, lambda t: t.try_cast("double") == value.try_cast("double")), -1),
                      F.get_json_object(text, f"$.{key}"))


def variant_type(v: Column) -> Column:
    """JSON type name of a VARIANT value ('STRING', 'BIGINT', 'VOID', ...)."""
    return F.schema_of_variant(v)


def strict_int32(text: Column) -> Column:
    """The integer in ``text`` when it is an optional sign and ASCII digits
    within signed 32 bits; otherwise null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int")).cast("bigint")


def strict_int64(text: Column) -> Column:
    """The integer in ``text`` when it is an optional sign and ASCII digits
    that fit 64 bits; otherwise null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number (optional sign,
    digits, optional fraction); otherwise null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
