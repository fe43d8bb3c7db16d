"""Lossless parsing of JSON with an unknown schema, entirely in the JVM.

On its own, `from_json` cannot distinguish the string "true" from true, normalizes 1.50 to 1.5,
and ignores text after the closing bracket. To avoid this, type markers are added before parsing: a
string becomes "|text" and a number becomes "1.50|". A *node* is what `from_json` then returns for a value:

    |text     a string          true, false, null     literals, unchanged
    1.50|     a number          {...} or [...]        an object or array, with nested markers intact

A SQL null in place of a node means that the value is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimelake.functions.arrays import let, map_last_wins

NULL_NODE = "null"
EMPTY_STRING_NODE = "|"
EMPTY_OBJECT_NODE = "{}"

_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_STRING_OR_NUMBER_PATTERN = (
    rf'(?s)"({_STRING_PATTERN})"?|(?<![^\s:,\[])({_NUMBER_PATTERN})(?!\s*:)'
)
_MARKED_VALUE_PATTERN = rf'(")\|({_STRING_PATTERN}")|"({_NUMBER_PATTERN})\|"'
_SURROGATE_PAIR_PATTERN = r"\\uD[89AB]..\\uD[C-F].."
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_node(text: Column) -> Column:
    """Parse JSON text into a node, returning null unless the entire text is one well-formed value.

    The value is parsed as the first element of an array. The second element is an unmarked sentinel
    string that no input can produce, and the parser only reaches it if there is no trailing content.
    """
    marked = F.regexp_replace(
        F.concat(text, F.lit(",")), _STRING_OR_NUMBER_PATTERN, '"$2|$1"'
    )
    parsed = F.from_json(
        F.concat(F.lit("["), marked, F.lit('"end"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda pair: F.when(
            F.get(pair, 1) == "end", _coalesce_null_node(F.get(pair, 0))
        ),
    )


def is_object(node: Column) -> Column:
    return node.startswith("{")


def is_list(node: Column) -> Column:
    return node.startswith("[")


def is_string(node: Column) -> Column:
    return node.startswith("|")


def get_node_type(node: Column) -> Column:
    """Return the node's type: 'string', 'object', 'list', 'null', 'boolean' or 'number'."""
    return (
        F.when(is_string(node), "string")
        .when(is_object(node), "object")
        .when(is_list(node), "list")
        .when(node == NULL_NODE, "null")
        .when(node.isin("true", "false"), "boolean")
        .when(node.isNotNull(), "number")
    )


def get_child(node: Column, *keys: str) -> Column:
    """Return the node at a case-sensitive key path, or null if it is missing or JSON null."""
    schema = "".join(f"struct<`|{key}`: " for key in keys) + "string" + ">" * len(keys)
    child = F.from_json(F.when(is_object(node), node), schema)
    for key in keys:
        child = child[f"|{key}"]
    return child


def object_to_map(node: Column, lower_case: bool = False) -> Column:
    """Convert an object to a map of nodes, keeping the last value for duplicate keys. Other types return null."""

    def build_map(parsed: Column) -> Column:
        keys = F.transform(
            F.map_keys(parsed),
            lambda key: _strip_string_marker(F.lower(key) if lower_case else key),
        )
        return map_last_wins(
            keys, F.transform(F.map_values(parsed), _coalesce_null_node)
        )

    return F.when(
        is_object(node), let(F.from_json(node, "map<string,string>"), build_map)
    )


def items(node: Column) -> Column:
    """Convert a JSON array to an array of nodes. Other types return null."""
    return F.when(
        is_list(node),
        F.transform(F.from_json(node, "array<string>"), _coalesce_null_node),
    )


def as_text(node: Column) -> Column:
    """Return the unescaped string, original number or boolean literal, or compact JSON; null for JSON null."""
    return (
        F.when(is_string(node), _strip_string_marker(node))
        .when(
            is_object(node) | is_list(node),
            F.regexp_replace(
                _unescape_surrogate_pairs(node), _MARKED_VALUE_PATTERN, "$1$2$3"
            ),
        )
        .when(node != NULL_NODE, F.substring_index(node, "|", 1))
    )


def get_text(node: Column, *keys: str) -> Column:
    return let(get_child(node, *keys), as_text)


def as_json(node: Column) -> Column:
    """Serialize a node as compact JSON."""
    array_json = F.to_json(F.array(_strip_string_marker(node)))
    quoted = F.regexp_extract(array_json, r"(?s)^\[(.*)\]\z", 1)
    return (
        F.when(is_string(node), quoted)
        .when(node == NULL_NODE, node)
        .otherwise(as_text(node))
    )


def as_boolean(node: Column) -> Column:
    """Convert JSON true or false to a boolean. Anything else, including the string "true", returns null."""
    return F.when(node == "true", True).when(node == "false", False)


def with_lower_case_keys(node: Column) -> Column:
    """Lowercase the node's object keys at every nesting level."""
    tokens = F.regexp_extract_all(node, F.lit(f'"{_STRING_PATTERN}":?|[^"]+'), 0)
    lowercased = F.transform(
        tokens,
        lambda token: F.when(token.endswith('":'), F.lower(token)).otherwise(token),
    )
    return F.when(
        is_object(node) | is_list(node), F.array_join(lowercased, "")
    ).otherwise(node)


def _coalesce_null_node(parsed: Column) -> Column:
    return F.coalesce(parsed, F.lit(NULL_NODE))


def _strip_string_marker(string_node: Column) -> Column:
    return F.substr(string_node, F.lit(2))


def _unescape_surrogate_pairs(node: Column) -> Column:
    """Decode characters above U+FFFF, such as emoji, which `from_json` leaves as escaped surrogate pairs."""

    def unescape_token(token: Column) -> Column:
        character = F.get_json_object(F.format_string('"%s"', token), "$")
        return F.when(token.startswith("\\uD"), character).otherwise(token)

    tokens = F.regexp_extract_all(
        node, F.lit(rf"{_SURROGATE_PAIR_PATTERN}|\\.|[^\\]+"), 0
    )
    return F.when(
        node.contains("\\uD"), F.array_join(F.transform(tokens, unescape_token), "")
    ).otherwise(node)
