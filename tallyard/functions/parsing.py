"""Strict parsing of typed values, CSV lines and JSON objects. Malformed input yields null.

Spark's casts and readers are permissive (padding, ``2020-1-5``, stray quotes, trailing text after a
JSON value), which would let corrupt deliveries go undetected.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Required string format for each Spark type.
TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "boolean": r"true|false",
}

# One RFC 4180 field. Possessive quantifiers keep matching linear on long or malformed lines.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Match the next numeric value after the previous match, skipping strings and punctuation.
_NEXT_JSON_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?=\s*[,\]}}])'
)
_INEXACT_NUMBER = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check that the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_as(text: ColumnOrName, type_name: str) -> Column:
    """Parse text as 'string' or a type in ``TYPE_PATTERNS``; return null if it is malformed."""
    text = as_column(text)
    if type_name == "string":
        return text
    return F.when(
        is_full_match(text, TYPE_PATTERNS[type_name]), text.try_cast(type_name)
    )


def parse_csv_line(line: ColumnOrName) -> Column:
    """Parse a CSV line into an array of unquoted fields; return null if its quoting is invalid."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    is_well_formed = is_full_match(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_json_object(text: ColumnOrName, value_type: str = "string") -> Column:
    """Parse a JSON object into a map of top-level fields; null unless it is exactly one object.

    With a string ``value_type``, non-string values are returned as compact JSON. Spark would parse
    fractional numbers as doubles, so numbers are temporarily wrapped in marker strings to preserve
    their exact digits.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array that ends in a sentinel, the hash of the text. The sentinel is
    the second element only if the text is a single complete value.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    start_marker = F.concat(sentinel, F.lit("<"))
    end_marker = F.concat(F.lit(">"), sentinel)
    quoted_markers = F.concat(F.lit('"'), start_marker), F.concat(
        end_marker, F.lit('"')
    )
    if value_type == "string":
        replacement = F.concat(
            F.lit("$1"), quoted_markers[0], F.lit("$2"), quoted_markers[1]
        )
        marked_text = F.regexp_replace(text, _NEXT_JSON_NUMBER, replacement)
        text = F.when(text.rlike(_INEXACT_NUMBER), marked_text).otherwise(text)
    json_array = F.concat(F.lit("["), text, F.lit(',{"seal":'), sentinel, F.lit("}]"))
    parsed = F.from_json(
        json_array, f"array<map<string,{value_type}>>", _STRICT_JSON_OPTIONS
    )

    def strip_markers(_: Column, value: Column) -> Column:
        stripped = reduce(F.replace, (*quoted_markers, start_marker, end_marker), value)
        return F.when(value.contains("<"), stripped).otherwise(value)

    def extract_object(items: Column) -> Column:
        members = F.when(
            F.get(items, 1)["seal"].try_cast("string") == sentinel, F.get(items, 0)
        )
        return (
            F.transform_values(members, strip_markers)
            if value_type == "string"
            else members
        )

    return F.transform(F.array(parsed), extract_object)[0]


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type.isNull() | (spark_type == "VOID"), "null")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
