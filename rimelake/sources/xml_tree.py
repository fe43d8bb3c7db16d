"""Parse a single XML file into a JSON-compatible tree. Runs on the executors.

Spark's XML reader cannot be used here: files may be gzipped or use one of three encodings,
namespace prefixes are undeclared, and elements missing from the schema must be preserved as text.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Container, Iterator, Sequence
from itertools import repeat
from typing import Any
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

TEXT_KEY = "#text"
NAME_PREFIX = "urn:wms:"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

UNZIP_ERRORS = (OSError, EOFError, zlib.error)
READ_ERRORS = (*UNZIP_ERRORS, expat.ExpatError, ValueError)


def decode(content: bytes, gzipped: bool) -> tuple[str, str]:
    """Return the decoded text without its byte order mark, and the first encoding that succeeded."""
    data = gzip.decompress(content) if gzipped else content
    for encoding in ("utf-8", "windows-1252"):
        try:
            return data.decode(encoding).removeprefix(BYTE_ORDER_MARK), encoding
        except UnicodeDecodeError:
            continue
    return data.decode("latin1"), "latin1"


def check_well_formed(text: str) -> None:
    """Raise if and only if `parse_tree` would. Building the tree cannot fail for well-formed XML."""
    expat.ParserCreate().Parse(text, True)


def parse_tree(text: str, list_keys: Container[str]) -> tuple[dict[str, Any], int]:
    """Parse XML into a nested dict with lowercase keys and trimmed text. Return the tree and its depth.

    Empty and nil elements become None unless they have other attributes. Repeated siblings become a
    list, as does a single value whose key is in `list_keys`. The tree is built bottom-up, one level
    at a time, so it supports arbitrary nesting depth.
    """
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(text, True)
    keys = {name: name.lower().replace(NAME_PREFIX, "") for name in parser.intern}
    subtrees: dict[Element, Any] = {}

    def convert_element(element: Element) -> Any:
        node = {}
        direct_text = element.text or ""
        is_nil = False
        for name, value in element.items():
            key, value = keys[name], value.strip() or None
            if key == "xsi:nil":
                is_nil = value in ("true", "1")
            elif key.partition(":")[0] != "xmlns":
                node[key] = [value] if key in list_keys else value
        if is_nil:
            return node or None
        for child in element:
            key = keys[child.tag]
            value = (
                subtrees.pop(child)
                if child in subtrees
                else (child.text or "").strip() or None
            )
            if key not in node:
                node[key] = [value] if key in list_keys else value
            elif isinstance(node[key], list):
                node[key].append(value)
            else:
                node[key] = [node[key], value]
            direct_text += child.tail or ""
        direct_text = direct_text.strip()
        if node and direct_text:
            node[TEXT_KEY] = direct_text
        return node or direct_text or None

    document = Element("")
    document.append(builder.close())
    levels = [[document]]
    while next_level := [
        child
        for element in levels[-1]
        for child in element
        if len(child) or child.keys()
    ]:
        levels.append(next_level)
    for level in reversed(levels):
        for element in level:
            subtrees[element] = convert_element(element)
    return subtrees[document], len(levels)


def to_json(node: Any) -> str:
    """Serialize to compact JSON. Trees too deep for the standard encoder use a slower, equivalent fallback."""
    try:
        return json.dumps(
            node, ensure_ascii=False, separators=(",", ":"), check_circular=False
        )
    except RecursionError:
        return "".join(_iter_json_chunks(node))


def _iter_json_chunks(tree: Any) -> Iterator[str]:
    stack = [(enumerate([(None, tree)]), "")]
    while stack:
        for index, (key, node) in stack[-1][0]:
            yield "," * bool(index) + ("" if key is None else f"{to_json(key)}:")
            if isinstance(node, (dict, list)):
                items, brackets = (
                    (node.items(), "{}")
                    if isinstance(node, dict)
                    else (zip(repeat(None), node), "[]")
                )
                yield brackets[0]
                stack.append((enumerate(items), brackets[1]))
                break
            yield to_json(node)
        else:
            yield stack.pop()[1]


def json_size_bytes(node: Any) -> int:
    return len(to_json(node).encode())


def iter_leaves(tree: dict) -> Iterator[tuple[str, str]]:
    """Yield (path, text) for each string leaf, with paths like `snapshot.inventory_list.inventory[0].units`."""
    segments, stack = [""], [iter(tree.items())]
    while stack:
        for segment, node in stack[-1]:
            if isinstance(node, str):
                yield "".join(segments) + segment, node
            elif node:
                segments.append(segment)
                if isinstance(node, dict):
                    stack.append((f".{key}", value) for key, value in node.items())
                else:
                    stack.append(
                        (f"[{index}]", item) for index, item in enumerate(node)
                    )
                break
        else:
            del segments[-1], stack[-1]


def truncate_tree(node: Any, max_depth: int) -> Any:
    """Return a copy of the tree with subtrees deeper than `max_depth` replaced by None."""
    if isinstance(node, list):
        return [truncate_tree(item, max_depth) for item in node]
    if isinstance(node, dict):
        return (
            {key: truncate_tree(value, max_depth - 1) for key, value in node.items()}
            if max_depth
            else None
        )
    return node


def with_default(
    node: Any, parent_path: Sequence[str], field_path: Sequence[str], default_json: str
) -> Any:
    """Set `field_path` to the parsed `default_json` on every element at `parent_path` where it is missing."""
    if isinstance(node, list):
        return [
            with_default(item, parent_path, field_path, default_json) for item in node
        ]
    if parent_path:
        if isinstance(node, dict) and parent_path[0] in node:
            node[parent_path[0]] = with_default(
                node[parent_path[0]], parent_path[1:], field_path, default_json
            )
    elif not isinstance(node, str):
        node, key = node or {}, field_path[0]
        if len(field_path) > 1:
            node[key] = with_default(node.get(key), (), field_path[1:], default_json)
        elif key not in node:
            node[key] = json.loads(default_json)
    return node


def get_at_path(node: Any, path: Sequence[str]) -> Any:
    for key in path:
        node = node.get(key) if isinstance(node, dict) else None
    return node


def replace_at_path(node: dict, path: Sequence[str], value: Any) -> dict:
    """Return a copy of `node` with an existing `path` set to `value`."""
    return {
        **node,
        path[0]: (
            replace_at_path(node[path[0]], path[1:], value) if len(path) > 1 else value
        ),
    }
