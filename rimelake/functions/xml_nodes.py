"""Accessors for JSON trees converted from XML. A node is a VARIANT, and paths are dot-separated keys.

A tree does not have to match the expected schema: mismatched values are read as null without
affecting other fields.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimelake.sources.xml_tree import TEXT_KEY

NODE_TYPE = "variant"
NODE_LIST_TYPE = "array<variant>"

_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def parse_branches(json_text: Column, types_by_path: Mapping[str, str]) -> Column:
    """Parse only the subtrees listed in `types_by_path` into nested structs.

    Parsing each array element as a separate node keeps trees of any size within the VARIANT size limit.
    """
    return F.from_json(
        json_text, _build_struct_schema(types_by_path), _UNLIMITED_STRING_OPTIONS
    )


def _build_struct_schema(types_by_path: Mapping[str, str]) -> str:
    children: dict[str, dict[str, str]] = {}
    for path, data_type in types_by_path.items():
        key, _, subpath = path.partition(".")
        children.setdefault(key, {})[subpath] = data_type
    fields = (
        f"`{key}`: {subtree.get('') or _build_struct_schema(subtree)}"
        for key, subtree in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def get_nodes(node: Column, path: str) -> Column:
    """Return the array of nodes at `path`."""
    return F.try_variant_get(node, f"$.{path}", NODE_LIST_TYPE)


def get_text(node: Column, path: str | None = None) -> Column:
    """Return the text of the element or attribute at `path` (default: `node`), even if the element has attributes."""
    json_path = f"$.{path}" if path else "$"
    raw_text = F.try_variant_get(node, json_path, "string")
    # Nested values are read as JSON, so only text that starts like JSON needs the slower type check.
    looks_nested = F.left(raw_text, F.lit(1)).isin("{", "[")
    is_nested = looks_nested & (
        F.schema_of_variant(F.try_variant_get(node, json_path, NODE_TYPE)) != "STRING"
    )
    return F.when(
        is_nested, F.try_variant_get(node, f'{json_path}["{TEXT_KEY}"]', "string")
    ).otherwise(raw_text)
