"""Strict parsing of JSON arrays and objects, independent of session configuration.

``from_json`` alone is too lenient for malformed feeds: it ignores anything after the first value, and it
may return fields parsed before an error. The text is therefore embedded in JSON wrappers that only parse
if it is exactly one complete value. Parsing a value as a string also loses its JSON type and the original
formatting of decimals, so markers are inserted beforehand where those matter. All regex patterns use
possessive quantifiers and run in linear time.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from shelfline.functions.columns import ColumnOrName, as_column, let
from shelfline.schemas import BIGINT, BOOLEAN, TEXT, struct_of

# By default Spark parses NaN and Infinity as numbers, even when quoted.
_STRICT_NUMBER_OPTIONS = {"allowNonNumericNumbers": "false"}
# The tail pattern matches a string literal after its opening quote, including the closing quote.
_STRING_TAIL_PATTERN = r"""(?:(?<=')(?:[^'\\]++|\\.)*+'|(?<=")(?:[^"\\]++|\\.)*+")"""
STRING_PATTERN = rf"""['"]{_STRING_TAIL_PATTERN}"""
_STRING_MARKER = "s"
# Starts with a Unicode noncharacter, which is reserved for internal use.
_NUMBER_MARKER = "﷐number:"
# Maps the first character of a marked value to its JSON type, except for numbers and null.
_JSON_TYPE_BY_PREFIX = {
    "{": "object",
    "[": "array",
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
}


def has_nested_prefix(text: ColumnOrName) -> Column:
    """Check whether the text starts like an array or object, to avoid costly parse exceptions on other text."""
    return as_column(text).rlike(r"\A\s*[\[{]")


def _parse_wrapped(
    text: ColumnOrName, wrapper_schema: StructType, single_quotes: bool
) -> Column:
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"complete":true}'))
    return F.from_json(
        wrapped,
        wrapper_schema,
        {**_STRICT_NUMBER_OPTIONS, "allowSingleQuotes": str(single_quotes).lower()},
    )


def _is_single_value(text: ColumnOrName) -> Column:
    """Check for exactly one value. An array wrapper rejects trailing members that an object wrapper accepts."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)


def is_complete(text: ColumnOrName, single_quotes: bool = False) -> Column:
    """Check whether the text is one complete JSON array or object, without materializing it. Never null."""
    is_valid_wrapper = _parse_wrapped(text, struct_of(complete=BOOLEAN), single_quotes)[
        "complete"
    ].isNotNull()
    return has_nested_prefix(text) & is_valid_wrapper & _is_single_value(text)


def parse_complete_json(
    text: Column, schema: DataType, single_quotes: bool = False
) -> Column:
    """Parse exactly one complete JSON value with ``schema``; return null for any other text."""

    def parse(json_text: Column) -> Column:
        wrapper = _parse_wrapped(
            json_text, struct_of(value=schema, complete=BOOLEAN), single_quotes
        )
        return let(
            wrapper,
            lambda parsed: F.when(
                parsed["complete"] & _is_single_value(json_text), parsed["value"]
            ),
        )

    return let(text, parse)


def _parse_object_elements(
    text: ColumnOrName,
    parse_elements: Callable[[Column, DataType], Column],
    schema: StructType,
) -> Column:
    """Extract an array with ``parse_elements``, applying ``schema`` to objects and nulling other elements.

    A single non-object element makes Spark's typed parse fail for the whole text, in which case this falls
    back to parsing each element. To distinguish objects from strings that look like them, a space is inserted
    after each opening brace: parsing only preserves it inside strings.
    """
    text = as_column(text)

    def parse_element(spaced_element: Column, element: Column) -> Column:
        return F.when(spaced_element.rlike(r"\A\{[^ ]"), F.from_json(element, schema))

    spaced_elements = parse_elements(
        F.regexp_replace(text, r"\{|\\u007[bB]", "$0 "), TEXT
    )
    return F.coalesce(
        parse_elements(text, schema),
        F.zip_with(spaced_elements, parse_elements(text, TEXT), parse_element),
    )


def parse_member_values(text: ColumnOrName, schema: StructType) -> Column:
    """Parse the values of a complete JSON object into an array, with null for non-object values."""
    return _parse_object_elements(
        text,
        lambda json_text, data_type: F.map_values(
            F.from_json(json_text, MapType(TEXT, data_type))
        ),
        schema,
    )


def deduplicate_map_keys(map_column: Column) -> Column:
    """Keep the last value for each key of a parsed map, since Spark's parser retains duplicate keys."""
    keys = F.map_keys(map_column)
    values = F.map_values(map_column)
    distinct_keys = F.array_distinct(keys)
    last_values = F.transform(
        distinct_keys,
        lambda key: F.element_at(
            values, -F.array_position(F.reverse(keys), key).cast("int")
        ),
    )
    return F.when(
        F.array_size(distinct_keys) < F.array_size(keys),
        F.map_from_arrays(distinct_keys, last_values),
    ).otherwise(map_column)


def parse_member_value(text: ColumnOrName, key: Column, schema: StructType) -> Column:
    """Parse the last value for ``key`` in a complete JSON object; return null if missing or not an object."""

    def parse_matching_values(json_text: Column, data_type: DataType) -> Column:
        return F.filter(
            F.map_entries(F.from_json(json_text, MapType(TEXT, data_type))),
            lambda entry: entry.key == key,
        ).value

    return F.try_element_at(
        _parse_object_elements(text, parse_matching_values, schema), F.lit(-1)
    )


def parse_strict(text: ColumnOrName, schema: StructType | ArrayType) -> Column:
    """Parse a JSON object or array of objects, allowing single-quoted strings.

    Returns null if the text is truncated or contains a bare ``None`` or an escape like ``\\xa0``. A numeric
    field of the wrong type or range only nulls that field. A single object is accepted as a one-element array.
    """
    if isinstance(schema, ArrayType):
        value = _parse_object_elements(
            text,
            lambda json_text, data_type: F.from_json(json_text, ArrayType(data_type)),
            schema.elementType,
        )
    else:
        value = F.from_json(text, schema, _STRICT_NUMBER_OPTIONS)
    return F.when(is_complete(text, single_quotes=True), value)


def quote_fractions(text: ColumnOrName, mark: str = _NUMBER_MARKER) -> Column:
    """Convert numbers that Spark would reformat as doubles into strings prefixed with ``mark``."""
    text = as_column(text)
    integer_pattern = r"-?+(?:0|[1-9]\d*+)"
    skip_pattern = (
        rf"""(?:{STRING_PATTERN}|[^'"\d-]++|(?!-0){integer_pattern}(?![.eE\d]))*+"""
    )
    fraction_pattern = (
        rf"{integer_pattern}(?:\.\d++)?+(?:[eE][-+]?+\d++)?+(?=\s*+[,\]}}])"
    )
    quoted = F.regexp_replace(
        text, rf"(?s)\G({skip_pattern})({fraction_pattern})", f'$1"{mark}$2"'
    )
    return F.when(text.rlike(r"[-+.eE]\d++\s*+[,\]}]"), quoted).otherwise(text)


def unquote_fractions(value: Column) -> Column:
    """Restore the original number literals in a value parsed as a string after ``quote_fractions``."""
    unquoted = F.regexp_replace(
        value, rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*+)"', "$1"
    )
    return F.when(value.contains(_NUMBER_MARKER), unquoted).otherwise(value)


def mark_strings(text: ColumnOrName) -> Column:
    """Prefix string values (not keys) with a marker to distinguish them from other types parsed as strings."""
    skip_pattern = rf"""(?:[^'"]++|{STRING_PATTERN}(?=\s*+:))*+"""
    return F.regexp_replace(
        text,
        rf"""(?s)\G({skip_pattern}['"])({_STRING_TAIL_PATTERN})""",
        f"$1{_STRING_MARKER}$2",
    )


def json_kind(marked_value: Column) -> Column:
    """Return the JSON type name of a value parsed as a string after ``mark_strings``."""
    type_by_prefix = F.create_map(
        *[F.lit(item) for pair in _JSON_TYPE_BY_PREFIX.items() for item in pair]
    )
    json_type = F.coalesce(
        F.try_element_at(type_by_prefix, F.left(marked_value, F.lit(1))),
        F.lit("number"),
    )
    return F.when(marked_value.isNull(), "null").otherwise(json_type)


def apply_schema(
    parse: Callable[[DataType], Column], schema: StructType | ArrayType
) -> Column:
    """Apply ``schema`` to marked JSON without type coercion; mismatched values become null.

    ``parse`` parses the JSON as a given data type. Values are extracted as strings, one nesting level at a time.
    """
    if isinstance(schema, ArrayType):
        return F.transform(
            parse(ArrayType(TEXT)),
            lambda element: _parse_typed_value(element, schema.elementType),
        )

    def parse_fields(raw_fields: Column) -> Column:
        return F.struct(
            *[
                _parse_typed_value(raw_fields[field.name], field.dataType).alias(
                    field.name
                )
                for field in schema
            ]
        )

    return let(parse(struct_of(**dict.fromkeys(schema.names, TEXT))), parse_fields)


def _parse_typed_value(marked_value: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return F.when(
            marked_value.startswith(_STRING_MARKER), F.substr(marked_value, F.lit(2))
        )
    if data_type in (BIGINT, BOOLEAN):
        matches_type = (
            marked_value.rlike(r"\A-?\d++\z")
            if data_type == BIGINT
            else marked_value.isin("true", "false")
        )
        return F.when(matches_type, marked_value.try_cast(data_type))
    has_expected_prefix = marked_value.startswith(
        "[" if isinstance(data_type, ArrayType) else "{"
    )
    return apply_schema(
        lambda schema: F.when(has_expected_prefix, F.from_json(marked_value, schema)),
        data_type,
    )
