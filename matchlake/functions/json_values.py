"""Strict JSON parsing and typed accessors that return null for invalid values instead of failing the job.

Documents are stored as variants: squads and registries are keyed by name, so no fixed schema fits
them, and a type mismatch in one element must not null out its siblings. Each accessor takes the name
of a variant column or field, and a JSON path within it.

Variants normalize numbers: version 1.10 would become 1.1, and 4.0 would look like an integer. To
preserve the original text, every number other than a plain integer is converted to a marker-prefixed
string before parsing, and the accessors strip the marker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnotnull, when

from matchlake.functions.text import MISSING_TOKENS

# A Unicode noncharacter, reserved for internal use by applications.
_NUMBER_MARKER = "\ufdd0"
_SKIP_TO_NUMBER_PATTERN = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,19}+(?![\d.eE]))*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*:)"

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
# The longest string Spark's parser accepts. Shorter input cannot fail because of its size.
_MAX_STRING_LENGTH = 20_000_000


def with_parsed_json(df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Parse JSON string `columns` in place, and `aliases` into new columns given as `target="source"`.

    The variant is null unless the text is exactly one JSON value without duplicate keys.
    """
    for target, source in {**{name: name for name in columns}, **aliases}.items():
        df = df.withColumn(target, evaluate_once(expr(parse_json_sql(source))))
    return df


def parse_plain_variant(text: str) -> Column:
    """Strictly parse JSON into a plain variant. This is faster, but does not preserve number formatting."""
    return expr(
        _read(f"get({_parse_with_sentinel_sql(text, text)}, 0)", "$[0]", "variant")
    )


def parse_elements(text: str) -> Column:
    """Parse a top-level array or single value into an array of plain variants; null unless it is strict JSON.

    A variant is limited to 128 MB. Arrays are split before variants are built, so the limit applies per element.
    """
    sentinel = f"string(xxhash64({text}))"
    parsed = f"from_json(concat('[', {text}, ',[', {sentinel}, ']]'), 'array<array<variant>>', map({_STRICT_JSON_OPTIONS}))"
    validated = f"filter(array({parsed}), pair -> {_read('get(get(pair, 1), 0)', '$', 'string')} = {sentinel})"
    single_value = f"get(transform({_parse_with_sentinel_sql(text, text)}, pair -> array({_read('pair', '$[0]', 'variant')})), 0)"
    return when(is_array_text(text), expr(f"get(get({validated}, 0), 0)")).otherwise(
        expr(single_value)
    )


def is_strict_json(text: str) -> Column:
    """Check whether the text is exactly one JSON value without duplicate keys."""
    return isnotnull(parse_elements(text))


def is_array_text(text: str) -> Column:
    """Check whether the text starts with `[`, ignoring leading whitespace."""
    return col(text).rlike(r"\A[ \t\r\n]*\[")


def exceeds_parser_limits(text: str) -> Column:
    """Check whether text that failed to parse as a variant is well-formed but too large or too deeply nested."""

    def is_parsable_sql(options: str) -> str:
        sentinel = f"xxhash64({text})"
        wrapped = f"""concat('{{"skipped":', {text}, ',"seal":', {sentinel}, '}}')"""
        return (
            f"from_json({wrapped}, 'seal bigint', map({options})).seal <=> {sentinel}"
        )

    limit_overrides = "".join(
        f", '{limit}', '{2**31 - 1}'"
        for limit in ("maxNestingDepth", "maxNumLen", "maxStringLen")
    )
    exceeds_limit = f"octet_length({text}) > {_MAX_STRING_LENGTH} OR NOT {is_parsable_sql(_STRICT_JSON_OPTIONS)}"
    return expr(
        f"{is_parsable_sql(_STRICT_JSON_OPTIONS + limit_overrides)} AND ({exceeds_limit})"
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Spark does not re-evaluate it in pushed-down filters."""
    return explode(array(value))


def json_as(value: str, path: str, sql_type: str) -> Column:
    """Extract the value as an array, map or struct, with nulls for the parts that do not match the type."""
    return expr(_read(value, path, sql_type))


def json_type(value: str, path: str = "$") -> Column:
    """Return the JSON type name: object, array, string, number, boolean, null or missing."""
    return expr(
        f"""CASE WHEN {_read(value, path, "struct<any: variant>")} IS NOT NULL THEN 'object'
                 WHEN {_read(value, path, "array<struct<any: variant>>")} IS NOT NULL THEN 'array'
                 WHEN {_variant_get_sql(value, path)} IS NULL THEN 'missing'
                 WHEN {_is_string_sql(value, path)} THEN 'string'
                 ELSE decode({_variant_type_sql(value, path)}, 'BOOLEAN', 'boolean', 'VOID', 'null', 'number') END"""
    )


def json_string(value: str, path: str = "$") -> Column:
    """Extract a JSON string; null for missing-value tokens and all other types."""
    text = _read(value, path, "string")
    return expr(
        f"if(NOT {_is_missing_sql(text)} AND {_is_string_sql(value, path)}, {text}, NULL)"
    )


def json_text(value: str, path: str = "$", any_type: bool = False) -> Column:
    """Extract a string or number as text; null if missing. Other types are null, or JSON text if `any_type` is set."""
    return expr(json_text_sql(value, path, any_type))


def json_integer(value: str, path: str = "$", sql_type: str = "bigint") -> Column:
    """Extract a quoted or unquoted integer (digits with an optional minus); null if invalid or it overflows `sql_type`."""
    variant_type = _variant_type_sql(value, path)
    is_quoted_integer = rf"{variant_type} = 'STRING' AND {_read(value, path, 'string')} RLIKE r'^-?[0-9]+\z'"
    return expr(
        f"if({variant_type} = 'BIGINT' OR ({is_quoted_integer}), {_read(value, path, sql_type)}, NULL)"
    )


def json_date(value: str, path: str = "$") -> Column:
    """Extract a date in yyyy-MM-dd format; null if invalid."""
    date_text = rf"regexp_extract({_read(value, path, 'string')}, r'^(?!0000)\d\d\d\d-\d\d-\d\d\z', 0)"
    return expr(f"try_cast({date_text} AS date)")


def json_source(value: str, path: str = "$") -> Column:
    """Serialize the value as compact JSON with sorted keys; null if it is absent or JSON null."""
    variant = _variant_get_sql(value, path)
    return expr(f"if(is_variant_null({variant}), NULL, {_to_json_sql(variant)})")


def set_json_member(value: str, key: str, member_col: str) -> Column:
    """Set `key` in an object to the value of `member_col` and return the result as JSON text."""
    other_members = f"map_filter({_read(value, '$', 'map<string, variant>')}, (name, old) -> name != '{key}')"
    return expr(
        _to_json_sql(
            f"to_variant_object(map_concat({other_members}, map('{key}', CAST({member_col} AS variant))))"
        )
    )


def parse_json_sql(text: str, sql_type: str = "variant") -> str:
    """Build the SQL used by `with_parsed_json`, for embedding in larger expressions."""
    return _read(
        f"get({_parse_with_sentinel_sql(mark_numbers_sql(text), text)}, 0)",
        "$[0]",
        sql_type,
    )


def mark_numbers_sql(text: str) -> str:
    """Build SQL that converts every JSON number other than a plain integer to a marker-prefixed string."""
    return rf"""regexp_replace({text}, r'\G({_SKIP_TO_NUMBER_PATTERN})({_NUMBER_PATTERN})', '$1"{_NUMBER_MARKER}$2"')"""


def unmark_numbers_sql(text: str) -> str:
    """Build SQL that converts marker-prefixed strings in JSON text back to numbers."""
    return f"""regexp_replace({text}, r'"{_NUMBER_MARKER}({_NUMBER_PATTERN})"', '$1')"""


def json_text_sql(value: str, path: str, any_type: bool) -> str:
    """Build the SQL used by `json_text`, for embedding in larger expressions."""
    text = _read(value, path, "string")
    return f"""CASE WHEN {_is_missing_sql(text)} THEN NULL
                    WHEN {_variant_type_sql(value, path)} IN ('STRING', 'BIGINT', 'DECIMAL(19,0)')
                        THEN trim(LEADING '{_NUMBER_MARKER}' FROM {text})
                    ELSE {_to_json_sql(_variant_get_sql(value, path)) if any_type else "NULL"} END"""


def _parse_with_sentinel_sql(text: str, original_text: str) -> str:
    """Build SQL for an array that holds the variant `[value, sentinel]`, or is empty if the text is invalid.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed in an
    array with its own hash appended as a sentinel, which is the second element only for a single value.
    """
    sentinel = f"string(xxhash64({original_text}))"
    parsed = f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))"
    return f"filter(array({parsed}), pair -> {_read('pair', '$[1]', 'string')} = {sentinel})"


def _to_json_sql(variant: str) -> str:
    return unmark_numbers_sql(f"to_json({variant})")


def _variant_get_sql(value: str, path: str) -> str:
    return value if path == "$" else f"try_variant_get({value}, '{path}')"


def _read(value: str, path: str, sql_type: str) -> str:
    return f"try_variant_get({value}, '{path}', '{sql_type}')"


def _variant_type_sql(value: str, path: str) -> str:
    return f"schema_of_variant({_variant_get_sql(value, path)})"


def _is_string_sql(value: str, path: str) -> str:
    return f"({_variant_type_sql(value, path)} = 'STRING' AND NOT startswith({_read(value, path, 'string')}, '{_NUMBER_MARKER}'))"


def _is_missing_sql(text: str) -> str:
    return f"({text} IS NULL OR {text} IN {MISSING_TOKENS})"
