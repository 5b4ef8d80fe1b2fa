"""JSON parsing without type coercion: the string "4.5" is not a number, and 7 is not a string.

`parse_json_document` parses a response body once into a variant. The other functions take a variant column
name and a JSON path, and evaluate to null if the value is missing or has a different JSON type. All of
them return SQL expression strings, for use in the CASE expressions that validate a response.
"""

_END_SENTINEL = "end of document 5c1f0b7e"

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_MAX_NESTING = 24


def _deduplicate_json_keys(json_expr: str) -> str:
    """Remove duplicate keys from each object in well-formed JSON, keeping the last occurrence."""
    nested_pattern = "(?!)"
    for _ in range(_MAX_NESTING):
        nested_pattern = (
            rf'[\[{{](?:[^"\[\]{{}}]++|{_JSON_STRING_PATTERN}|{nested_pattern})*+[\]}}]'
        )
    skip_to_next_key = (
        rf'(?:[^",\[\]{{}}]++|{_JSON_STRING_PATTERN}|{nested_pattern})*+,\s*+'
    )
    duplicate_pattern = rf"({_JSON_STRING_PATTERN})\s*+:{skip_to_next_key}(?=(?:(?!\1){skip_to_next_key})*+\1)"
    # Also match and preserve all other string literals, so that a match never starts inside one.
    return f"regexp_replace({json_expr}, r'{duplicate_pattern}|({_JSON_STRING_PATTERN})', '$2')"


def parse_json_document(json_col: str) -> str:
    """Parse the named string column as a variant; return null unless it holds exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To reject such input, the
    string is parsed as the first element of an array whose second element must be a known sentinel.

    For duplicate keys, the last value is kept. Spark's parser rejects duplicates, so well-formed input that
    fails to parse is retried with its keys deduplicated.
    """
    wrapped_json = f"""concat('[', {json_col}, ', "{_END_SENTINEL}"]')"""
    is_well_formed = (
        f"size(from_json({wrapped_json}, 'array<string>', {_STRICT_JSON_OPTIONS})) = 2"
    )
    fallback = f"if({is_well_formed}, try_parse_json({_deduplicate_json_keys(wrapped_json)}), NULL)"
    parsed = f"coalesce(try_parse_json({wrapped_json}), {fallback})"
    validated = f"filter(array({parsed}), pair -> try_variant_get(pair, '$[1]', 'string') = '{_END_SENTINEL}')"
    return f"try_variant_get(get({validated}, 0), '$[0]')"


def _extract_typed_value(
    variant_col: str, path: str, type_pattern: str, data_type: str
) -> str:
    has_type = f"schema_of_variant(try_variant_get({variant_col}, '{path}')) RLIKE '^({type_pattern})'"
    return (
        f"if({has_type}, try_variant_get({variant_col}, '{path}', '{data_type}'), NULL)"
    )


def json_string(variant_col: str, path: str) -> str:
    """Extract the JSON string at the path, decoding escape sequences."""
    return _extract_typed_value(variant_col, path, "STRING", "string")


def json_number(variant_col: str, path: str) -> str:
    """Extract the JSON number at the path as a double."""
    return _extract_typed_value(variant_col, path, "BIGINT|DECIMAL|DOUBLE", "double")


def json_integer(variant_col: str, path: str) -> str:
    """Extract the JSON number at the path as a bigint if it has no fraction or exponent and fits in 64 bits."""
    return _extract_typed_value(variant_col, path, "BIGINT", "bigint")


def json_array(variant_col: str, path: str) -> str:
    """Extract the JSON array at the path as an array of variants."""
    return f"try_variant_get({variant_col}, '{path}', 'array<variant>')"


def json_key_count(variant_col: str, path: str = "$") -> str:
    """Count the keys of the JSON object at the path."""
    return f"array_size(map_keys(try_variant_get({variant_col}, '{path}', 'map<string, variant>')))"


def json_is_present(variant_col: str, path: str) -> str:
    """Check whether the path exists and holds a value other than JSON null."""
    return f"isnotnull(try_variant_get({variant_col}, '{path}', 'string'))"
