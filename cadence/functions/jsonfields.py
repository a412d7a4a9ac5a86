"""Reading typed fields out of JSON payload text.

A payload is accepted only when it is strict JSON (double quotes, complete
document). Fields are read by exact name; a missing field, JSON null or a
value of the wrong JSON type (a boolean, object or array in a text field)
gives null, except that a JSON number in a text field reads as it is written.
A quoted number in a numeric field gives null, and a non-integral or
out-of-range number in an integer field gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Parser options: strict quoting, no comments; field-level type errors give null.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

# JSON allows only these whitespace characters before a document.
_OBJECT_START = r"^[ \t\r\n]*\{"
# One whole document: its last character (closing bracket, quote or scalar) is
# followed only by whitespace, so text after a complete document is rejected.
_WHOLE_DOCUMENT = (r"(?s)^[ \t\r\n]*(\{.*\}|\[.*\]|\".*\"|-?[0-9][0-9.eE+-]*|true|false|null)"
                   r"[ \t\r\n]*$")


def json_variant(text: Column) -> Column:
    """Text parsed as strict JSON of any shape into a variant; null if invalid."""
    return F.when(F.regexp_like(text, F.lit(_WHOLE_DOCUMENT)), F.try_parse_json(text))


def is_json(text: Column) -> Column:
    """True when the text is valid strict JSON of any shape (false for null)."""
    return F.coalesce(json_variant(text).isNotNull(), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is valid strict JSON whose top-level value is an object."""
    return F.coalesce(is_json(text) & F.regexp_like(text, F.lit(_OBJECT_START)), F.lit(False))


def as_written(text: Column, value: Column, name: str) -> Column:
    """``value``, or the number it was parsed from as the payload writes it.

    The parser turns ``1.50`` into ``1.5`` and ``1e3`` into ``1000.0``; the
    literal after the field's name replaces them if it is the same number. Only
    values that look like such a number are searched for in the payload.
    """
    literal = F.regexp_extract(text, rf'"{name}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)', 1)
    first = F.left(value, F.lit(1))
    number = F.contains(value, F.lit(".")) & ((first == "-") | first.between("0", "9"))
    same = literal.try_cast("double") == value.try_cast("double")
    return F.when(number, F.when(same, literal).otherwise(value)).otherwise(value)


def _text_value(text: Column, value: Column, name: str) -> Column:
    """A text field: strings as they are, numbers as their text, other JSON values null.

    The parser writes a boolean, object or array as its JSON text; only values
    that look like that (``true``, ``false``, ``{...``, ``[...``) are checked
    against the value's actual JSON type, so ordinary rows pay nothing extra.
    """
    looks_structured = (value.isin("true", "false") | F.startswith(value, F.lit("{"))
                        | F.startswith(value, F.lit("[")))
    kind = F.schema_of_variant(F.try_variant_get(json_variant(text), f"$.{name}", "variant"))
    is_text = ~(kind.isin("BOOLEAN") | F.startswith(kind, F.lit("OBJECT"))
                | F.startswith(kind, F.lit("ARRAY")))
    return F.when(value.isNull() | ~looks_structured, as_written(text, value, name)).when(is_text, value)


def select_json_fields(df: DataFrame, text: str, schema: StructType, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the schema's fields read from the JSON object text in ``text``.

    All fields are null unless the text is a strict JSON object. The payload is
    parsed once and the fields are checked in the next projection, so the
    parser never runs once per field. Exploding the one result keeps it apart
    from a caller's filters, which would otherwise be moved in front of the
    parse and run the parser again for every mention of a field.
    """
    t = F.col(text)
    parsed = df.select(*keep, t.alias("_json_text"), F.explode(F.array(
        F.when(is_json_object(t), F.from_json(t, schema, STRICT_JSON_OPTIONS)))).alias("_json"))
    out = []
    for f in schema.fields:
        value = F.col("_json." + f.name)
        if isinstance(f.dataType, StringType):
            value = _text_value(F.col("_json_text"), value, f.name)
        out.append(value.alias(f.name))
    return parsed.select(*keep, *out)


def payload_reason(value: Column) -> Column:
    """Why a raw payload cannot be read as a JSON object, or null when it can.

    ``null_value``, ``invalid_utf8``, ``invalid_json`` or ``not_object``, tested
    in that order.
    """
    text = F.try_validate_utf8(value.cast("string"))
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(text.isNull(), F.lit("invalid_utf8"))
            .when(~is_json(text), F.lit("invalid_json"))
            .when(~F.regexp_like(text, F.lit(_OBJECT_START)), F.lit("not_object")))
