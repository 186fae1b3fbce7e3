"""Strict parsing of JSON documents.

Spark's JSON functions stop after the first value and ignore trailing content. To accept only input
that is exactly one complete value, these parsers wrap it in an array followed by a sentinel (a hash
of the input) and check that the second parsed element is the sentinel.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

# Variants are built and serialized recursively, so deeper nesting could overflow an executor stack.
MAX_DEPTH = 1000

# Keeps the last value when a variant has duplicate keys. Spark otherwise rejects the document, and
# this can only be configured at the session level.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Match the next number with an exponent of three or more digits, and capture everything that
# precedes it.
_HUGE_NUMBER = r"-?\d[\d.]*+[eE][+-]?\d{3,}+"
_UP_TO_HUGE_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++|(?!{_HUGE_NUMBER})[\d-][\w.+-]*+)*+)'
_VALID_HUGE_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?[eE][+-]?\d++)(?!\s*:)"


def parse_document(text: Column, schema_ddl: str) -> Column:
    """Parse `text` into a `schema_ddl` struct; null unless it is exactly one valid JSON object.

    Fields are matched by exact name. Missing or mistyped values become null without affecting the
    other fields. String fields accept any JSON value as text.
    """
    return F.coalesce(
        _parse_strict(text, schema_ddl), _parse_permissive(text, schema_ddl)
    )


def _parse_strict(text: Column, schema_ddl: str) -> Column:
    """Fast path. Return null on any schema mismatch, as one bad element nulls its whole array."""
    parsed = F.from_json(
        F.concat(
            F.lit('{"pair":['),
            text,
            F.lit(',{"_seal":"'),
            _hex_hash(text),
            F.lit('"}]}'),
        ),
        f"pair array<struct<{schema_ddl}, _seal: string>>, misfit string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"},
    )

    def unwrap(wrapper: Column) -> Column:
        is_valid = wrapper["misfit"].isNull() & (
            F.get(wrapper["pair"], 1)["_seal"] == _hex_hash(text)
        )
        return F.when(is_valid, F.get(wrapper["pair"], 0).dropFields("_seal"))

    return _evaluate_once(parsed, unwrap)


def _parse_permissive(text: Column, schema_ddl: str) -> Column:
    """Parse each field and array element separately, with the same parser so that values match."""

    def extract_field(name: str, data_type: str) -> Column:
        return F.from_json(text, f"`{name}` {data_type}", _STRICT_JSON_OPTIONS)[name]

    def parse_field(field: StructField) -> Column:
        if not isinstance(field.dataType, ArrayType):
            return extract_field(field.name, field.dataType.simpleString())

        def parse_element(element_json: Column, masked_element: Column) -> Column:
            parsed = F.from_json(
                element_json, field.dataType.elementType, _STRICT_JSON_OPTIONS
            )
            return F.when(masked_element.startswith("{"), parsed)

        # Mask string contents so that only actual JSON objects start with a brace.
        masked_json = F.regexp_replace(
            extract_field(field.name, "string"), _STRING, '""'
        )
        masked_elements = F.from_json(
            masked_json, "array<string>", _STRICT_JSON_OPTIONS
        )
        elements = extract_field(field.name, "array<string>")
        return F.when(
            elements.isNotNull(), F.zip_with(elements, masked_elements, parse_element)
        )

    document = F.struct(
        *(parse_field(f).alias(f.name) for f in StructType.fromDDL(schema_ddl))
    )
    return F.when(text.rlike(r"\A\s*\{") & is_single_json_value(text), document)


def is_single_json_value(text: Column) -> Column:
    """Check that `text` is exactly one valid JSON value of any depth, without materializing it.

    Only a single value is valid both as the contents of an array and as an object field's value.
    """
    parts = ('{"a":[', text, '],"b":', text, ',"seal":"', _hex_hash(text), '"}')
    parsed = F.from_json(
        F.concat(*map(F.lit, parts)), "seal string", _STRICT_JSON_OPTIONS
    )
    return parsed["seal"] == _hex_hash(text)


def quote_huge_numbers(text: Column, prefix: str = "") -> Column:
    """Quote numbers that a variant cannot represent, such as 1e999, preserving their text."""
    quoted = F.regexp_replace(
        text, _UP_TO_HUGE_NUMBER + _VALID_HUGE_NUMBER, f'$1"{prefix}$2"'
    )
    return F.when(text.rlike(r"[eE][+-]?\d{3}"), quoted).otherwise(text)


def parse_documents(text: Column) -> Column:
    """Parse a JSON file into documents: the elements of a top-level array, or its single value.

    Returns null unless the file is exactly one valid JSON value. Each document is a separate
    variant, so `MAX_DEPTH` and the variant size limit apply per document rather than per file.
    """
    sentinel = _hex_hash(text)
    is_array = text.rlike(r"\A\s*\[")
    array_text = F.when(is_array, text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    parsed = F.from_json(
        F.concat(F.lit("["), array_text, F.lit(',["'), sentinel, F.lit('"]]')),
        "array<array<variant>>",
        # Wrapping adds two nesting levels.
        _STRICT_JSON_OPTIONS | {"maxNestingDepth": str(MAX_DEPTH + 2)},
    )

    def unwrap(wrapper: Column) -> Column:
        documents = F.get(wrapper, 0)
        has_sentinel = get_variant_string(F.get(F.get(wrapper, 1), 0), "$") == sentinel
        return F.when(has_sentinel & (is_array | (F.size(documents) == 1)), documents)

    return _evaluate_once(parsed, unwrap)


def get_variant_string(document: Column | str, path: str) -> Column:
    """Extract the value at a case-sensitive variant path as a string; null if missing or null."""
    return F.try_variant_get(document, path, "string")


def _hex_hash(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]
