"""Split a JSON tree on its large arrays into ordered, size-bounded chunks. Runs on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from rimelake.sources.xml_tree import json_size_bytes, replace_at_path, get_at_path


@dataclass(frozen=True)
class RecordSizeLimits:
    """A tree of `limit` bytes or more, as compact JSON, is split into chunks of about `target` bytes."""

    limit: int = 1024 * 1024
    target: int = 500 * 1024


def split_tree(
    node: dict,
    split_paths: Sequence[Sequence[str]],
    sizes: RecordSizeLimits,
    outer_bytes: int = 0,
) -> Iterator[tuple[dict, list[int]]]:
    """Yield copies of `node` that each hold a slice of the list at `split_paths[0]`.

    Each chunk comes with the 1-based position of its first item at every level that was split. An item
    that would reach the limit on its own is split on the next path, so a chunk is oversized only if it
    holds a single unsplittable item. Every chunk repeats the envelope (everything outside the list),
    so chunks with a large envelope take more items to amortise that overhead.
    """
    path = split_paths[0]
    items = get_at_path(node, split_paths[0])
    envelope_bytes = outer_bytes + json_size_bytes(replace_at_path(node, path, []))
    target_payload_bytes = max(sizes.target - envelope_bytes, envelope_bytes)
    start = payload_bytes = 0
    for index, item in enumerate(items):
        item_bytes = json_size_bytes(item)
        if payload_bytes and (
            payload_bytes >= target_payload_bytes
            or envelope_bytes + payload_bytes + item_bytes >= sizes.limit
        ):
            yield replace_at_path(node, path, items[start:index]), [start + 1]
            start, payload_bytes = index, 0
        if (
            envelope_bytes + item_bytes >= sizes.limit
            and len(split_paths) > 1
            and get_at_path(item, split_paths[1])
        ):
            for chunk, positions in split_tree(
                item, split_paths[1:], sizes, envelope_bytes
            ):
                yield replace_at_path(node, path, [chunk]), [index + 1, *positions]
            start = index + 1
        else:
            payload_bytes += item_bytes + len(",")
    if payload_bytes:
        yield replace_at_path(node, path, items[start:]), [start + 1]
