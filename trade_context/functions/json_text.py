"""Reading JSON objects out of text columns leniently, while knowing which texts are not one object.

Spark's JSON reader accepts single quotes and bare field names, but it stops after the first value of a text and
ignores whatever follows it, and it gives null rather than a corrupt record for blank text. To know that a text
is exactly one JSON object, the text is read as the first element of a two-element array whose second element is
an end marker: trailing junk, a second object or a truncated object all break the array, and the marker must
come back intact. It holds a hash of the text, so no text can bring the marker itself. Everything stays inside one
``from_json`` call in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END_MARKER_FIELD = "__end_of_record__"
PARSED_COLUMN = "__parsed_json__"

# Reader options: single-quoted names and strings; bare names only where asked for.
QUOTED_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedFieldNames": "false", "mode": "PERMISSIVE"}
LENIENT_JSON_OPTIONS = {**QUOTED_JSON_OPTIONS, "allowUnquotedFieldNames": "true"}


def text_fields_schema(names: list[str]) -> T.StructType:
    """A schema reading each named field as its raw text; numbers keep their exact digits."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def is_blank(text: Column) -> Column:
    """Null, empty or only white space."""
    return F.coalesce(text.rlike(r"^\s*$"), F.lit(True))


def parse_one_object(
    rows: DataFrame, text: Column, field_names: list[str], *, bare_names: bool = False
) -> tuple[DataFrame, Column, Column]:
    """Read ``text`` as one JSON object with the given fields, each as text.

    Returns ``(rows, ok, fields)``. The rows carry the parsed text in ``PARSED_COLUMN``, to be dropped once the other two
    have been used. ``ok`` is true only when the whole text is exactly one JSON object (single or double
    quotes; unquoted names too with ``bare_names``); ``fields`` is a struct of the named fields as raw text, matched
    by exact name. A missing field or a JSON null is null; unknown fields are ignored.
    """
    element = T.StructType(text_fields_schema(field_names).fields + [T.StructField(END_MARKER_FIELD, T.LongType())])
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"' + END_MARKER_FIELD + '":'), mark, F.lit("}]"))
    options = LENIENT_JSON_OPTIONS if bare_names else QUOTED_JSON_OPTIONS
    # Spark copies a plain expression into everything that reads it, but computes a generated column once for each row.
    once = F.explode_outer(F.array(F.from_json(wrapped, T.ArrayType(element), options)))
    rows = rows.select("*", once.alias(PARSED_COLUMN))
    parsed = F.col(PARSED_COLUMN)
    first = parsed.getItem(0)
    ok = (
        text.rlike(r"^\s*\{")
        & (F.size(parsed) == 2)
        & first.isNotNull()
        & (parsed.getItem(1).getField(END_MARKER_FIELD) == mark)
    )
    fields = F.struct(*[first.getField(n).alias(n) for n in field_names])
    return rows, F.coalesce(ok, F.lit(False)), fields


def is_integer_text(text: Column) -> Column:
    """Text of a whole number with no fraction or exponent."""
    return text.rlike(r"^-?[0-9]+\z")


def is_number_text(text: Column) -> Column:
    """Text of a decimal number, with or without fraction and exponent; words such as NaN and type suffixes are none."""
    return text.rlike(r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z")
