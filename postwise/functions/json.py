"""Scalar extraction and strict conversion of JSON payload fields.

Payloads arrive as JSON text. They are parsed once into a VARIANT and every
field is read from that value, so a 10 KB caption is never re-parsed per field.

Extraction rule: a string, number or boolean gives its text; an object, an
array, JSON null, an absent key, a NULL payload or malformed JSON gives NULL.
The text of a number is that of its value, however it was written: 1.50 gives 1.5.
Conversion is strict: an integer field takes a JSON integer or quoted integer
text of at most 19 digits that fits in a signed 64-bit value; a time field
takes ``YYYY-MM-DDTHH:MM:SS`` with 0, 3 or 6 fraction digits and a final ``Z``.
A present value that fails conversion gives NULL while its text is not NULL, by
which callers can quarantine the whole row instead of silently losing the value.

The rules are written as SQL text, so that staging can lay them out in steps that
refer to each other's columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postwise.functions.text import strip_ws

# Variant type names (as printed by schema_of_variant) that hold a JSON integer.
INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Patterns without backslashes need no escaping inside SQL string literals.
INTEGER_TEXT = "^-?[0-9]{1,19}$"
TIMESTAMP_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{3}|[.][0-9]{6})?Z$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'"

# What repairs accept beyond that: texts that stand for an absent value, integers with
# thousands separators or a fraction of zeros, and times with an offset.
ABSENT_TEXTS = ("", "n/a")
LOOSE_INTEGER_TEXT = "^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.]0+)?$"
OFFSET_TIMESTAMP_TEXT = TIMESTAMP_TEXT.replace("Z$", "[+-][0-9]{2}:[0-9]{2}$")
OFFSET_TIMESTAMP_FORMAT = TIMESTAMP_FORMAT.replace("'Z'", "XXX")


def parse_payload(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL for NULL or malformed input."""
    return F.try_parse_json(text)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text parsed and its first non-blank character opens an object."""
    return parsed.isNotNull() & F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def element_sql(parsed: str, key: str) -> str:
    """The VARIANT element of a top-level key."""
    return f"try_variant_get({parsed}, '$.{key}', 'variant')"


def kind_sql(element: str) -> str:
    """The element's type name (BIGINT, STRING, OBJECT<...>, VOID, ...)."""
    return f"schema_of_variant({element})"


def text_sql(element: str, kind: str) -> str:
    """Scalar text: strings, numbers and booleans give their text; objects,
    arrays, JSON null and absent keys give NULL."""
    return (f"CASE WHEN {kind} IS NULL OR {kind} = 'VOID' OR startswith({kind}, 'OBJECT') "
            f"OR startswith({kind}, 'ARRAY') THEN NULL "
            f"ELSE try_variant_get({element}, '$', 'string') END")


def value_sql(element: str, kind: str, text: str, target: str) -> str:
    """Strict conversion of a field's scalar text to its target type."""
    if target == "text":
        return text
    if target == "long":
        integers = ", ".join(f"'{name}'" for name in INTEGER_VARIANT_TYPES)
        return (f"CASE WHEN {kind} IN ({integers}) THEN try_variant_get({element}, '$', 'bigint') "
                f"WHEN {kind} = 'STRING' AND {text} RLIKE '{INTEGER_TEXT}' "
                f"THEN try_cast({text} AS BIGINT) END")
    if target == "timestamp":
        return (f"CASE WHEN {kind} = 'STRING' AND {text} RLIKE '{TIMESTAMP_TEXT}' "
                f"THEN try_to_timestamp({text}, \"{TIMESTAMP_FORMAT}\") END")
    raise ValueError(f"unknown field kind {target!r}")


def repaired_sql(element: str, kind: str, text: str, target: str) -> str:
    """Conversion of integers and times that :func:`value_sql` refuses for how they are
    written. An unquoted number counts if it is whole. The digits left after a repair have to
    pass the strict rule."""
    if target == "long":
        digits = f"regexp_replace({text}, ',|[.]0+$', '')"
        double = f"try_variant_get({element}, '$', 'double')"
        return (f"CASE WHEN {kind} IN ('FLOAT', 'DOUBLE') THEN if({double} = rint({double}), try_cast({double} AS BIGINT), NULL) "
                f"WHEN ({kind} = 'STRING' OR startswith({kind}, 'DECIMAL')) AND {text} RLIKE '{LOOSE_INTEGER_TEXT}' "
                f"AND {digits} RLIKE '{INTEGER_TEXT}' THEN try_cast({digits} AS BIGINT) END")
    return (f"CASE WHEN {kind} = 'STRING' AND {text} RLIKE '{OFFSET_TIMESTAMP_TEXT}' "
            f"THEN try_to_timestamp({text}, \"{OFFSET_TIMESTAMP_FORMAT}\") END")


def field(parsed: str, key: str, target: str) -> Column:
    """One converted field of the column named ``parsed``, for callers that need only a few."""
    element = element_sql(parsed, key)
    kind = kind_sql(element)
    return F.expr(value_sql(element, kind, f"({text_sql(element, kind)})", target))


def array_texts(parsed: Column, key: str, booleans: bool = False) -> Column:
    """Texts of the string and number elements of an array field, and with
    ``booleans`` of its boolean ones (true, false), stripped of leading and
    trailing Unicode white space. NULL, object and array elements are skipped.
    NULL when the field is not an array."""
    items = F.try_variant_get(parsed, f"$.{key}", "array<variant>")
    numeric = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

    def element_text(x: Column) -> Column:
        kind = F.schema_of_variant(x)
        keep = (kind == "STRING") | kind.isin(*numeric) | kind.startswith("DECIMAL")
        if booleans:
            keep |= kind == "BOOLEAN"
        return F.when(keep, strip_ws(F.try_variant_get(x, "$", "string")))

    return F.filter(F.transform(items, element_text), lambda t: t.isNotNull())
