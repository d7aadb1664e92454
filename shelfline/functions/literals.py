"""Parse nested values that were stored as Python list and dict literals.

These literals differ from JSON in their quotes, three keywords and a few escapes, so they are converted and
passed to Spark's JSON parser; no Python runs per row. As with ``json.dumps``, tuples become lists and scalar
keys become strings. Values with no JSON equivalent, such as sets and bytes, cannot be parsed.

Simple string replacement handles most inputs. The rest are tokenized with regular expressions, which are all
possessive and therefore run in linear time without recursion on inputs of any length.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfline.functions.columns import ColumnOrName, as_column, let
from shelfline.functions.nested import (
    STRING_PATTERN,
    is_complete,
    mark_strings,
    has_nested_prefix,
    parse_complete_json,
    apply_schema,
)
from shelfline.schemas import TEXT

# A valid JSON string, and a non-trailing comma.
_JSON_STRING = r'''"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrtu])*+"'''
_INNER_COMMA = r",(?!\s*+[\]}])"
# Match input made up entirely of JSON tokens or entirely of Python tokens. Spark's parser validates the nesting.
_JSON_ONLY_PATTERN = (
    rf"""\A(?:{_JSON_STRING}\s*+:?+|[^'",:(NTFuU]++|(?<=[nr])u|{_INNER_COMMA})*+\z"""
)
_PYTHON_ONLY_PATTERN = rf"(?s)\A(?:[uU]?{STRING_PATTERN}|[\[{{(](?!\s*+,)|[-+.0-9eE\]}}),:\s]++|None|True|False)*+\z"
# A number or keyword after conversion to JSON syntax.
_UNQUOTED_SCALAR = r"-?\d++(?:\.\d++)?+(?:[eE][-+]?\d++)?+|null|true|false"
# An escape sequence that simple replacement could mishandle, including an escaped backslash.
_RARE_ESCAPE = r"""\\[^'"nrtux]"""
# Control characters that Python allows unescaped in a string and JSON doesn't.
_RAW_CONTROL = r"[\x01-\x09\x0b\x0c\x0e-\x1f]"
# Splits text into individual escape sequences, individual control characters and the runs between them.
_ESCAPE_OR_RUN = r"(?s)\\(?:x\p{XDigit}{2}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|[0-7]{1,3}|.)|[^\\\x00-\x1f]++|."
# The end of a number that Spark would reformat: one with a fractional part or an exponent, or negative zero.
_FRACTION = r"[-+.eE]\d++\s*+[,\]})]"

# Python keywords and their JSON equivalents.
_PYTHON_TO_JSON_KEYWORDS = {"None": "null", "True": "true", "False": "false"}


def _unicode_escape(code_point: Column) -> Column:
    """Format a code point as a JSON escape, using a surrogate pair if it exceeds 16 bits."""
    code_point = code_point.cast("int")
    surrogate_pair = F.format_string(
        r"\u%04x\u%04x",
        F.shiftright(code_point, 10) + 0xD7C0,
        code_point % 0x400 + 0xDC00,
    )
    return F.when(code_point > 0xFFFF, surrogate_pair).otherwise(
        F.format_string(r"\u%04x", code_point)
    )


def _escape_to_json(piece: Column) -> Column:
    """Convert one segment of a Python string to JSON syntax. As in Python, unknown escapes keep their backslash."""
    return (
        F.when(
            piece.rlike(r"\A\\[xU]."),
            _unicode_escape(F.conv(F.substr(piece, F.lit(3)), 16, 10)),
        )
        .when(
            piece.rlike(r"\A\\[0-7]"),
            _unicode_escape(F.conv(F.substr(piece, F.lit(2)), 8, 10)),
        )
        .when(
            piece.rlike(rf"\A{_RAW_CONTROL}"),
            F.format_string(r"\u%04x", F.ascii(piece)),
        )
        .when(piece == r"\a", r"\u0007")
        .when(piece == r"\v", r"\u000b")
        .when(piece.rlike(r"""\A\\[^\\'"bfnrtuxUN\n]"""), F.concat(F.lit("\\"), piece))
        .otherwise(piece)
    )


def _tokenize(text: Column) -> Column:
    """Split text into quoted strings and the segments between them."""
    return F.regexp_extract_all(text, F.lit(rf"""(?s){STRING_PATTERN}|[^'"]++"""), 0)


def _is_string(token: Column) -> Column:
    return token.startswith("'") | token.startswith('"')


def _syntax_to_json(token: Column) -> Column:
    """Convert the text between two quoted strings to JSON syntax, leaving tuple parentheses in place."""
    for python_keyword, json_keyword in _PYTHON_TO_JSON_KEYWORDS.items():
        token = F.replace(token, F.lit(python_keyword), F.lit(json_keyword))
    cleaned = F.regexp_replace(token, r"[uU]\z|,(?=\s*+[\]})])", "")
    return F.regexp_replace(
        cleaned, rf"(?<![-+.\w])({_UNQUOTED_SCALAR})(?=\s*+:)", '"$1"'
    )


def _token_to_json(token: Column) -> Column:
    segments = F.regexp_extract_all(token, F.lit(_ESCAPE_OR_RUN), 0)
    escaped = F.array_join(F.transform(segments, _escape_to_json), "")
    converted = F.when(~_is_string(token), _syntax_to_json(token))
    return converted.when(token.rlike(rf"[\\{_RAW_CONTROL}]"), escaped).otherwise(token)


def _join_tokens(tokens: Column) -> Column:
    """Concatenate converted tokens, turning tuples into lists. Return null if a parenthesis is closed by a bracket."""

    def join_with_delimiters(opening: str, closing: str) -> Column:
        def replace_parentheses(token: Column) -> Column:
            replaced = F.replace(
                F.replace(token, F.lit("("), F.lit(opening)), F.lit(")"), F.lit(closing)
            )
            return F.when(_is_string(token), token).otherwise(replaced)

        return F.array_join(F.transform(tokens, replace_parentheses), "")

    has_tuples = F.exists(tokens, lambda token: token.rlike(r"""\A[^'"()]*+[()]"""))
    return F.when(
        ~has_tuples
        | is_complete(join_with_delimiters('{"tuple":[', "]}"), single_quotes=True),
        join_with_delimiters("[", "]"),
    )


def _to_json_by_token(text: Column) -> Column:
    """Convert a Python literal to JSON, keeping its quote style. Return JSON unchanged, and null for mixed syntax."""
    # A single parenthesized value without a comma is not a tuple.
    parenthesized_scalar = rf"\(\s*+([uU]?{STRING_PATTERN}|[-+.\w]++)\s*+\)"
    tokens = _tokenize(
        F.regexp_replace(
            text, rf"(?s)({STRING_PATTERN})|{parenthesized_scalar}", "$1$2"
        )
    )
    converted = let(F.transform(tokens, _token_to_json), _join_tokens)
    return F.when(text.rlike(_JSON_ONLY_PATTERN), text).when(
        text.rlike(_PYTHON_ONLY_PATTERN), converted
    )


def _to_json_by_replacement(text: Column) -> Column:
    """Convert a literal with only common escapes to JSON, keeping its quote style. Other input yields null or invalid JSON.

    Keywords are replaced everywhere, with a tab appended. A tab is whitespace between values but a
    syntax error inside a string, so an accidentally modified string fails to parse.
    """
    converted = F.replace(text, F.lit(r"\x"), F.lit(r"\u00"))
    is_simple = ~text.contains("\\") | ~text.rlike(_RARE_ESCAPE)
    for python_keyword, json_keyword in _PYTHON_TO_JSON_KEYWORDS.items():
        converted = F.replace(
            converted, F.lit(python_keyword), F.lit(f"{json_keyword}\t")
        )
        is_simple &= ~text.contains(json_keyword)
    return F.when(is_simple, converted)


def _parse_with_fallbacks(
    text: ColumnOrName, schema: DataType, marked: bool = False
) -> Column:
    candidates = [
        _to_json_by_replacement(as_column(text)),
        _to_json_by_token(as_column(text)),
    ]
    sources = map(mark_strings, candidates) if marked else candidates
    attempts = [
        parse_complete_json(source, schema, single_quotes=True) for source in sources
    ]
    return F.when(has_nested_prefix(text), F.coalesce(*attempts))


def literal_to_json(text: ColumnOrName) -> Column:
    """Convert a complete list or object in JSON or Python syntax to equivalent JSON. Return null for other input."""
    return _parse_with_fallbacks(text, TEXT)


def parse_literal(text: ColumnOrName, schema: StructType | ArrayType) -> Column:
    """Parse JSON or a Python literal with ``schema``. Malformed input and values of the wrong type become null."""
    return apply_schema(
        lambda read_schema: _parse_with_fallbacks(text, read_schema, marked=True),
        schema,
    )


def _quote(text: Column) -> Column:
    """Encode text as a JSON string, escaping only double quotes, backslashes and control characters."""
    control_escapes = F.lit(
        [json.dumps(chr(code_point)).strip('"') for code_point in range(0x20)]
    )
    segments = F.regexp_extract_all(
        F.regexp_replace(text, r'["\\]', r"\\$0"), F.lit(r"(?s)[^\x00-\x1f]++|."), 0
    )
    escaped = F.transform(
        segments,
        lambda piece: F.coalesce(F.get(control_escapes, F.ascii(piece)), piece),
    )
    return F.concat(F.lit('"'), F.array_join(escaped, ""), F.lit('"'))


def _requote_token(token: Column) -> Column:
    decoded = F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>")[0]
    return F.when(_is_string(token), _quote(decoded)).otherwise(
        F.regexp_replace(token, r"\s++", "")
    )


def as_canonical_json(text: ColumnOrName) -> Column:
    """Return ``literal_to_json`` output in canonical form: no whitespace, original order and digits, and minimal escaping."""
    text = as_column(text)
    json_from_tokens = F.array_join(
        F.transform(_tokenize(_to_json_by_token(text)), _requote_token), ""
    )

    def canonicalize(spark_json: Column) -> Column:
        # Spark's output differs from the canonical form only in fractional numbers and Unicode escapes.
        is_canonical = ~spark_json.contains("\\u") & ~text.rlike(_FRACTION)
        return F.when(spark_json.isNull() | is_canonical, spark_json).otherwise(
            json_from_tokens
        )

    return let(literal_to_json(text), canonicalize)
